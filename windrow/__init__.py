"""Windrow: ingest, storage and analytics for weather-station telemetry on Apache Spark."""

__version__ = "0.1.0"
