"""Operators for preparing large text corpora: cleaning, deduplication, search and packing."""
