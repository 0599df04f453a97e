"""Ingestion, latest state and field extraction for raw documents."""
