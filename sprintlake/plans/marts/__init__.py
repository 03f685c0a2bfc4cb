"""Queries for the analytics marts."""
