"""Incremental jobs driven by a stream of uploads (Structured Streaming)."""
