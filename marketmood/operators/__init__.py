"""Reusable, storage-independent DataFrame transformations."""
