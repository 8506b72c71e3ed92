"""Weather data on Spark: ingestion, validation, table maintenance, reports, streams and models."""

__version__ = "0.1.0"
