"""Structured Streaming enrichment of result messages and its sinks."""

__all__ = [
]
