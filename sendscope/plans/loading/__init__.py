"""Jobs that load feeds into stored tables and keep those tables current."""
