"""Text corpus preparation for model training: extraction, scoring, deduplication and layout.

Nothing else in the library depends on this package.
"""
