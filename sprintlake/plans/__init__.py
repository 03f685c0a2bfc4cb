"""Predefined queries, each taking a SparkSession and a folder of Parquet tables.

A query runs an operator or a job on the tables in the folder. Job queries write to a new scratch folder
and return the stored output. Parameters default to ``SNAPSHOT_TIME`` and to representative search criteria.
"""

from datetime import datetime

# Snapshot timestamp of the sample tables, and the default as-of time for queries.
SNAPSHOT_TIME = datetime(2025, 6, 30, 12)
SNAPSHOT_DAY = SNAPSHOT_TIME.date()
