"""Readers: stored tables, delivered delimited lines and saved models."""
