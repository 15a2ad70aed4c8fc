"""Detection and masking of personally identifiable information (PII)."""
