"""Message feed queries."""
