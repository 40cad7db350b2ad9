"""Structured Streaming jobs: staging and marts kept current as export batches arrive."""
