"""A Spark data source for web archives (WARC 1.1, ISO 28500), plus page archiving utilities."""
