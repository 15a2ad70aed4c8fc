"""Exact duplicate detection, and near-duplicate detection using word shingles or embeddings."""
