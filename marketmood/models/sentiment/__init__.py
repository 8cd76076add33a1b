"""The three-class sentiment classifier."""
