"""Table-independent column expressions that run natively in the JVM."""
