"""Structured Streaming jobs over landed responses and document files."""
