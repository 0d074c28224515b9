"""Structured Streaming form of the poll merge."""
