"""Change request log queries."""
