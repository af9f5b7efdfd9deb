"""Structured Streaming applications over topic streams."""
