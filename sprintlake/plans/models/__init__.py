"""Queries for feature engineering, training and scoring."""
