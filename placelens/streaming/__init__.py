"""Structured Streaming jobs: running position aggregates and a click map kept current as report pages land."""
