"""Bug discovery and resolution rates over five-minute windows that slide every minute."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from sprintlake.functions.times import MINUTE, utc_date
from sprintlake.functions.values import count_status
from sprintlake.operators.feed import read_messages
from sprintlake.session import run_in_parallel
from sprintlake.sources.scratch import materialize
from sprintlake.sources.store import Draft
from sprintlake.streaming.sinks import add_counts, keep_current, not_stored_yet

RATE_TABLE = "bug_flow_rates"
WINDOW_MINUTES = 5
_OBSERVATIONS_TABLE = "bug_sightings"
_SCHEMAS = {
    RATE_TABLE: """
        window_start timestamp, window_end timestamp, bugs_found bigint, bugs_resolved bigint,
        found_per_minute double, resolved_per_minute double""",
    _OBSERVATIONS_TABLE: "window_start timestamp, id bigint, status string",
}


def bug_sightings(records: DataFrame) -> DataFrame:
    """Return one row per distinct window, bug and status (active or resolved) observed in the messages."""
    messages = read_messages(records, ("bugs",), "id", "status")
    valid_df = messages.filter(
        col("id").isNotNull() & col("status").isin("active", "resolved")
    )
    windowed_df = valid_df.select(
        window("sent_at", f"{WINDOW_MINUTES} minutes", "1 minute"), "id", "status"
    )
    return windowed_df.selectExpr(
        "window.start AS window_start", "id", "status"
    ).distinct()


def _count_bugs(observations: DataFrame) -> DataFrame:
    return observations.groupBy("window_start").agg(
        count_status("active").alias("bugs_found"),
        count_status("resolved").alias("bugs_resolved"),
    )


def _merge_rate_increments(stored: DataFrame, increments: DataFrame) -> DataFrame:
    return add_counts(["window_start"], stored, increments).select(
        "window_start",
        timestamp_micros(unix_micros("window_start") + WINDOW_MINUTES * MINUTE).alias(
            "window_end"
        ),
        "bugs_found",
        "bugs_resolved",
        (col("bugs_found") / WINDOW_MINUTES).alias("found_per_minute"),
        (col("bugs_resolved") / WINDOW_MINUTES).alias("resolved_per_minute"),
    )


def start_bug_flow_rates(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``RATE_TABLE``, the counts of distinct bugs found and resolved per window, in the store at ``output``.

    Observations are partitioned by day and deduplicated against those already stored. The counts therefore stay
    exact with duplicate and late messages, and a micro-batch reads only the affected partitions.
    """
    partition_date = utc_date("window_start")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_df = materialize(bug_sightings(batch_df))
        if affected_dates := draft.touched(_OBSERVATIONS_TABLE, new_df, partition_date):
            new_df = materialize(
                not_stored_yet(
                    new_df,
                    draft.read(_OBSERVATIONS_TABLE, affected_dates),
                    new_df.columns,
                )
            )
        merge_counts = partial(
            draft.merge,
            RATE_TABLE,
            _count_bugs(new_df),
            partition_date,
            _merge_rate_increments,
        )
        run_in_parallel(
            batch_df.sparkSession,
            [
                merge_counts,
                partial(draft.append, _OBSERVATIONS_TABLE, new_df, partition_date),
            ],
        )

    return keep_current(records, output, RATE_TABLE, _SCHEMAS, process_batch, interval)
