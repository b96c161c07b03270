"""Subject lines and free-text feedback."""
