"""Prepare text corpora for language-model training: cleaning, deduplication, scoring and mixing.

Nothing else in the library depends on this package.
"""
