"""Streaming jobs that maintain tables from the changelogs."""
