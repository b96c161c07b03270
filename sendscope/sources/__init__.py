"""Data sources and sinks: Parquet folders, the catalog, keyed tables and text models."""
