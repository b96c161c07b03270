"""Documented catalog tables and the daily metrics view."""
