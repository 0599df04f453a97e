"""Session timeliness, care gaps and the alert mart."""
