"""Tokenization, token id storage and sequence packing."""
