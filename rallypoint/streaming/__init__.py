"""Structured Streaming jobs: the same cleaning and parsing as the batch jobs, applied as data lands."""
