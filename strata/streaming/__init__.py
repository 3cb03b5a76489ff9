"""Structured Streaming jobs that keep feature tables current."""
