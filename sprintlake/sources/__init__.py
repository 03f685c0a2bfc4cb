"""Data sources and sinks: tracker tables, topics, stores and databases."""
