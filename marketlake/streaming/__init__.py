"""Structured Streaming jobs: continuous file ingest and a keyed conformed-orders upsert."""
