"""Incremental jobs over the extracts read as streams."""
