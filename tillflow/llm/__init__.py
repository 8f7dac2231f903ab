"""Preparing text corpora for language-model training: deduplication, filtering, encoding, packing, search."""
