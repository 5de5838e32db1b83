"""Operators that turn a raw text corpus into training data: filtering, deduplication, scoring and tokenization.

Each operator reads only the columns it requires, so extra input columns are ignored regardless of their names.
Nothing else in the library depends on this package.
"""
