"""Planning, comparing and growing mailing lists."""
