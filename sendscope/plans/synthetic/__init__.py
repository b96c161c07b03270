"""Reproducible synthetic marketing data at any scale."""
