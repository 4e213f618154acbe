"""Structured Streaming jobs: the logger, the feed monitor and continuously updated tables."""
