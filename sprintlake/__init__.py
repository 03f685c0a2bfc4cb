"""Batch, streaming and machine-learning jobs for software-delivery data, on Apache Spark."""
