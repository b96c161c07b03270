"""Predictive models trained on the marketing tables."""
