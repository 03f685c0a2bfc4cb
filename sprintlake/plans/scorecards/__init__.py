"""Queries for the scorecards."""
