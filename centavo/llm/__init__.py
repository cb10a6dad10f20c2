"""Prepare text for language model training: cleaning, deduplication, tokenization and packing."""
