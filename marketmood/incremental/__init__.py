"""Persisted tables that are updated incrementally with each load instead of being rebuilt."""
