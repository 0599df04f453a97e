"""Validation, reconciliation and audits."""
