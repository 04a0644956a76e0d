"""Connectors for Parquet tables, topics, the schema registry, the weather API and databases."""
