"""PII detection and redaction using fixed-format patterns and a boosted-tree classifier for candidate spans."""
