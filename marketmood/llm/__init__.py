"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scoring and packing.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to a folder of tables.
"""
