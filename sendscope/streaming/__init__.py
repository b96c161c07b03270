"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive weeks late and must not be dropped, so these jobs use no watermark. Results are
independent of arrival order and micro-batch boundaries.
"""
