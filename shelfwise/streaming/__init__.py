"""Structured Streaming jobs: continuous ingest of drop folders and monitoring."""
