"""Batch jobs that rebuild the analytics marts."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sprintlake.ml.features import training_examples
from sprintlake.operators import distributions, health, members, trends
from sprintlake.operators.joins import union_all
from sprintlake.session import run_in_parallel
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source

log = logging.getLogger(__name__)

# SQL expression for the number of tasks and bugs that one row of each mart represents.
_ITEMS_PER_ROW = {
    "project_health": "zeroifnull(task_total) + zeroifnull(bug_total)",
    "member_performance": "zeroifnull(tasks_total) + zeroifnull(bugs_assigned)",
    "bug_severity_stats": "bug_count",
    "weekly_trends": "tasks_created + bugs_found",
    "training_examples": "1",
}


def refresh_full_marts(
    spark: SparkSession,
    source: str | Tables,
    store: str,
    run_date: date,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite four marts, append this run's training examples, and return control totals for the stored data.

    Examples are appended only if the run completes. Reusing a ``run_id`` overwrites that run's examples, which
    makes scheduler retries of a completed run idempotent. The inputs are not cached: each mart reads a few
    different columns, so scanning the columnar files is cheaper.
    """
    projects, tasks, bugs, users = read_source(
        spark, source, "projects", "tasks", "bugs", "users"
    )
    marts = {
        "project_health": health.project_health(projects, tasks, bugs, run_date),
        "member_performance": members.member_performance(users, tasks, bugs, run_date),
        "bug_severity_stats": distributions.bug_severity_stats(bugs),
        "weekly_trends": trends.weekly_trends(tasks, bugs),
    }
    with Store(spark, store).commit() as draft:
        partition_key = f"run {run_id}" if run_id else f"commit {draft.version + 1}"
        write_examples = partial(
            draft.put,
            "training_examples",
            training_examples(tasks, bugs),
            partition_key,
        )
        run_in_parallel(spark, [write_examples, partial(draft.replace_all, marts)])
    return union_all(
        draft.read(mart).selectExpr(
            f"'{mart}' AS mart",
            "count(*) AS row_count",
            f"zeroifnull(sum({count_expr})) AS item_count",
        )
        for mart, count_expr in _ITEMS_PER_ROW.items()
    )


def refresh_light_marts(
    spark: SparkSession, source: str | Tables, store: str
) -> DataFrame:
    """Overwrite the simple health mart and the severity and task status distributions; return the health mart.

    Source table row counts are logged and saved in the store's metadata under ``rows_read``.
    """
    projects, tasks, bugs = read_source(spark, source, "projects", "tasks", "bugs")
    row_counts = distributions.table_row_counts(
        {"projects": projects, "tasks": tasks, "bugs": bugs}
    )
    with Store(spark, store).commit() as draft:
        draft.notes["rows_read"] = dict(row_counts.collect())
        log.info("rows read: %s", draft.notes["rows_read"])
        draft.replace_all(
            {
                "project_health_simple": health.project_health_simple(
                    projects, tasks, bugs
                ),
                "severity_label_distribution": distributions.severity_label_distribution(
                    bugs
                ),
                "task_status_distribution": distributions.task_status_distribution(
                    tasks
                ),
            }
        )
    return draft.read("project_health_simple")
