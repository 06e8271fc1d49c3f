"""Preparing text corpora for language-model training: archives, sharding, filters, de-duplication and packing."""
