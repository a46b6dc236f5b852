"""Structured Streaming jobs. Each consumes a message stream and resumes from its checkpoint."""
