"""Scheduled batch jobs that poll, backfill, publish, merge and maintain the history table."""
