"""Preparing text corpora for language-model training: filters, fingerprints, deduplication, packing."""
