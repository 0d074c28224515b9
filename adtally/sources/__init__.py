"""Readers and writers at the edges: stored tables, landed payloads, CSV."""
