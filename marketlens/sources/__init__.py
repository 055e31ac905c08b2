"""Scans of the raw extracts, curated copies, quality checks, views and report sinks."""
