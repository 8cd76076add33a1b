"""Readers and writers for tables, raw files and incrementally maintained tables."""
