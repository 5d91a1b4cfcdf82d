"""Structured Streaming jobs: central ingestion, alerts, feeds and live monitors."""
