"""Structured Streaming services: reconstruction, file conversion, structure, throughput."""
