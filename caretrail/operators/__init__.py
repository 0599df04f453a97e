"""DataFrame-to-DataFrame transformations, independent of source and target paths."""
