"""Structured Streaming jobs over landed departure files."""
