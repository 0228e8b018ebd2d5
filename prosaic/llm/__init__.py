"""Preparation of language-model training data: counts, quality, deduplication,
secrets, page text, source mixing, vector search and sequence packing.

The rest of the library does not import this subpackage.
"""
