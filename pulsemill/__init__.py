"""Device-telemetry ingestion, reporting and monitoring on Apache Spark."""

__version__ = "0.2.0"
