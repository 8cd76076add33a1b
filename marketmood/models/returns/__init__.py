"""Random forests that predict returns."""
