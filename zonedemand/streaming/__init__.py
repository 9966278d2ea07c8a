"""Structured Streaming jobs: per-batch cell counts and their roll-up, bounded intake,
live scoring of trip events and of demand questions."""

__all__ = [
]
