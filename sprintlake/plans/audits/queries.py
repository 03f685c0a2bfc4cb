"""Audit queries for table data quality, late-arriving records and feed drift."""

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs.audit import audit_quality
from sprintlake.operators import feed_audits
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.tables import read_table, read_tables


def entity_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and invalid values (disallowed values or orphaned foreign keys) for each checked column."""
    return audit_quality(spark, folder, scratch_folder(spark, "store"))


def late_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the late records that a ten-minute watermark would drop."""
    return feed_audits.late_record_audit(read_table(spark, folder, "topic_records"))


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the latest message for each task and bug still matches the tracker."""
    return feed_audits.feed_drift(
        *read_tables(spark, folder, "topic_records", "tasks", "bugs")
    )
