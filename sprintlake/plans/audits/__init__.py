"""Audits of the tables and the feed."""
