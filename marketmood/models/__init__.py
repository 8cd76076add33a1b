"""The sentiment classifier and the return forests: training, scoring and persistence."""
