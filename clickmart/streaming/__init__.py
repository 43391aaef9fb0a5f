"""Structured Streaming jobs: bronze ingest, raw landing and watermarked window metrics."""
