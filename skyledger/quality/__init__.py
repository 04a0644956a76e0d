"""Data quality checks for provider responses, topic messages and stored readings."""
