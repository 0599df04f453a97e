"""The reporting cohort and its scores."""
