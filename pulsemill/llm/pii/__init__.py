"""Detect and redact personally identifiable information (PII) and secrets."""
