"""Jobs for PII handling, masking and identity matching."""
