"""Structured Streaming jobs that update tables as records, edges and requests arrive."""
