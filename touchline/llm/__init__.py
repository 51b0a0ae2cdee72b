"""Operators that prepare text corpora for training: filters, extraction, deduplication and mixing."""
