"""Continuous loads from the purchase feed with Structured Streaming."""
