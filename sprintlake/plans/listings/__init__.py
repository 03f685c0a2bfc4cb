"""Search and listing queries."""
