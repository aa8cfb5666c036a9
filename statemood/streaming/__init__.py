"""Structured Streaming jobs: per-subject scoring, state counts, topic copy, CSV replay."""
