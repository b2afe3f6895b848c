"""Structured Streaming jobs whose aggregates are per batch, never cumulative."""
