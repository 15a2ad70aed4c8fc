"""Shared utilities for corpus operators: Arrow batches, word hashes, sampling and Bloom filters."""
