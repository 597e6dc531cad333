"""Preparing text corpora for language-model training: filtering, deduplication, privacy and tokens."""
