"""Readers for the input tables and raw JSON, with load-time validation."""
