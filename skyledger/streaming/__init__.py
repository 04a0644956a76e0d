"""Structured Streaming jobs that ingest the topic, merge it and maintain materialized views."""
