"""Ingestion of delivered CSV files, stored as one row per line, into typed, validated tables."""
