"""Queries for the streaming jobs."""
