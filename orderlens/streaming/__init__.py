"""Structured Streaming jobs over the order feed."""

__all__ = [
]
