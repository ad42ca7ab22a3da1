"""Structured Streaming versions of the collection, loading and enrichment jobs."""
