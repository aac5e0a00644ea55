"""Structured Streaming jobs for address repair and lookup service monitoring."""
