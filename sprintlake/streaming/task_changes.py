"""Apply a stream of updates and deletes to the task table using merge-on-read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sprintlake.changes.entities import TASK
from sprintlake.changes.merge import (
    VERSIONS_COLUMN,
    combine_net_changes,
    merge_changes,
    compute_net_changes,
    with_column_versions,
)
from sprintlake.changes.verdicts import validate_requests
from sprintlake.sources.store import Draft, Snapshot, Store
from sprintlake.streaming.sinks import keep_current

LIVE_TASKS_TABLE = "live_tasks"
PENDING_CHANGES_TABLE = "pending_task_changes"
_JOB_NAME = "task_changes"
_OPERATIONS = ("update", "delete")


def start_task_changes(
    requests: DataFrame, output: str, tasks: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the task table in the store at ``output``, initializing it from ``tasks`` on the first run.

    Changes are spread across the whole table, so a micro-batch never reads or rewrites it. Instead, it appends its
    net changes to ``PENDING_CHANGES_TABLE``. :func:`read_live_tasks` merges them at read time, and
    :func:`fold_task_changes` compacts them into the base table.

    Each row tracks which request last set each column, so duplicate and out-of-order requests are safe.
    Deletes are hard deletes, and later updates cannot restore a deleted row.
    """
    store = Store(requests.sparkSession, output)
    if not store.snapshot().has(LIVE_TASKS_TABLE):
        with store.commit() as draft:
            draft.replace(LIVE_TASKS_TABLE, with_column_versions(tasks, TASK))

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        validated_df = validate_requests(
            batch_df, [(TASK, operation) for operation in _OPERATIONS]
        )
        draft.put(
            PENDING_CHANGES_TABLE,
            compute_net_changes(validated_df.filter(col("fault").isNull()), TASK),
            str(draft.notes[_JOB_NAME]),
        )

    task_requests = requests.filter(
        (col("entity") == TASK.name) & col("op").isin(*_OPERATIONS)
    )
    return keep_current(task_requests, output, _JOB_NAME, {}, process_batch, interval)


def _merge_pending_changes(snapshot: Snapshot) -> DataFrame:
    tasks = snapshot.read(LIVE_TASKS_TABLE)
    return (
        merge_changes(
            tasks, combine_net_changes(snapshot.read(PENDING_CHANGES_TABLE), TASK), TASK
        )
        if snapshot.has(PENDING_CHANGES_TABLE)
        else tasks
    )


def read_live_tasks(store: Store) -> DataFrame:
    """Return the task table with pending changes applied and the version metadata column dropped."""
    return _merge_pending_changes(store.snapshot()).drop(VERSIONS_COLUMN)


def fold_task_changes(spark: SparkSession, store: str) -> None:
    """Compact pending changes into ``LIVE_TASKS_TABLE``. Run this while the stream is stopped, for example nightly."""
    with Store(spark, store).commit() as draft:
        if draft.has(PENDING_CHANGES_TABLE) and not draft.is_blank(
            PENDING_CHANGES_TABLE
        ):
            draft.replace(LIVE_TASKS_TABLE, _merge_pending_changes(draft))
            draft.clear(PENDING_CHANGES_TABLE)
