"""Eligibility, score change, alerts and models."""
