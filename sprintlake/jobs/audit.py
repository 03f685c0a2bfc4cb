"""Data quality audit job for the tracker tables."""

from pyspark.sql import DataFrame, SparkSession

from sprintlake.operators import quality
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source

FINDINGS = "quality_findings"


def audit_quality(spark: SparkSession, source: str | Tables, store: str) -> DataFrame:
    """Overwrite the ``FINDINGS`` table with every invalid value and return the counts per checked column."""
    tables = dict(
        zip(quality.AUDITED_TABLES, read_source(spark, source, *quality.AUDITED_TABLES))
    )
    with Store(spark, store).commit() as txn:
        txn.replace(FINDINGS, quality.find_invalid_values(tables))
    return quality.quality_summary(tables, txn.read(FINDINGS))
