"""Jobs that build the marts and their underlying fact tables."""
