"""Structured Streaming jobs that ingest, score and monitor data as it arrives."""
