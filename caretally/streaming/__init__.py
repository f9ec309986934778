"""Structured Streaming jobs that keep tables current as reports arrive."""
