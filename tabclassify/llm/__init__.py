"""Preparing text corpora for training language models: cleaning, deduplication, encoding."""
