"""Consent, complaints, suppression and erasure."""
