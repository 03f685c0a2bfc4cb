"""Queries for the rule-based predictions and the assistant."""
