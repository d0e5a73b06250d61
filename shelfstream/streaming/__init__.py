"""Structured Streaming jobs over staged listing files and expected totals."""
