"""Operators for preparing text corpora: scoring, filtering, de-duplication, packing and search."""
