"""Structured Streaming jobs: curated ingestion, running counts, alerts and a live model."""
