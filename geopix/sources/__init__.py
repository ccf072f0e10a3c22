"""Readers, writers and generators of photo tables."""
