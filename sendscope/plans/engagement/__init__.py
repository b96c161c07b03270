"""Reports on contact and company engagement over time."""
