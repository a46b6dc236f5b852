"""Data sources and sinks: topics, file-based tables and object stores."""
