"""Jobs that build and publish the curated tables."""
