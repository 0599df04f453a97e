"""The patient roster."""
