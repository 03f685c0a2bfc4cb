"""Score incoming bug messages with the saved severity model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sprintlake.ml import severity
from sprintlake.ml.registry import ModelRegistry
from sprintlake.operators.feed import read_messages
from sprintlake.sources.scratch import materialize
from sprintlake.streaming.sinks import RecordTable, for_each_batch


def triage_table(spark: SparkSession, output: str) -> RecordTable:
    """Return the triage table: one row per parseable bug record, with the severity predicted from its title."""
    schema = """
        topic string, partition_no bigint, offset_no bigint, sent_at timestamp, bug_id bigint, title string,
        severity string, confidence double, method string"""
    return RecordTable(spark, f"{output}/triage", schema)


def start_bug_triage(
    records: DataFrame, output: str, models: str, interval: str | None = None
) -> StreamingQuery:
    """Score each bug record and append it exactly once to :func:`triage_table`.

    The model is loaded from the registry at ``models`` at startup. Without one, scoring falls back to keyword rules.
    """
    spark = records.sparkSession
    table = triage_table(spark, output)
    model = ModelRegistry(spark, models).load(severity.NAME)
    predict_severity = partial(
        severity.with_predicted_severity, model=model, row_id="offset_no"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(materialize(batch_df), batch_id, prepare=predict_severity)

    bug_titles = read_messages(records, ("bugs",), "id", "title").withColumnRenamed(
        "id", "bug_id"
    )
    return for_each_batch(bug_titles, output, "bug_triage", write_batch, interval)
