"""Streaming ingest, running counts and request answering over landing folders."""
