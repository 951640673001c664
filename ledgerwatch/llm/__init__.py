"""Preparing text for training language models: cleaning, deduplication, scoring, packing and sharding of documents."""
