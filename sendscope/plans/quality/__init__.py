"""Data quality and event tracking checks."""
