"""Data sources and sinks: input table definitions, CSV files and result storage."""
