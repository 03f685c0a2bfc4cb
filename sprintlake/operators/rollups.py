"""Work counted per project, product or user.

Tasks and bugs are aggregated before they meet their owner. Joining the raw rows would multiply the two
counts, and would send all of a very large project to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from sprintlake.functions.numbers import percent
from sprintlake.functions.values import count_status


def with_aggregates(
    owners: DataFrame, items: DataFrame, link: str, **measures: Column
) -> DataFrame:
    """Add aggregates over the ``items`` whose ``link`` column holds the owner's ``id``; null without any."""
    named = [measure.alias(name) for name, measure in measures.items()]
    return owners.join(items.groupBy(col(link).alias("id")).agg(*named), "id", "left")


def with_counts(
    owners: DataFrame, items: DataFrame, link: str, **counts: Column
) -> DataFrame:
    """Like :func:`with_measures`, but an owner without items gets zeros."""
    return with_aggregates(owners, items, link, **counts).fillna(0, list(counts))


def project_counts(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """``projects`` with ``task_total``, ``task_done``, ``bug_total`` and ``bug_resolved``.

    Only the exact statuses done and resolved are finished work; closed items add to the totals alone.
    """
    counted = with_counts(
        projects,
        tasks,
        "project_id",
        task_total=count("*"),
        task_done=count_status("done"),
    )
    return with_counts(
        counted,
        bugs,
        "project_id",
        bug_total=count("*"),
        bug_resolved=count_status("resolved"),
    )


def project_rollup(projects: DataFrame, tasks: DataFrame, bugs: DataFrame) -> DataFrame:
    """:func:`project_counts` under the field names of the project feed."""
    feed_names = {
        "task_total": "task_count",
        "task_done": "done_count",
        "bug_total": "bug_count",
        "bug_resolved": "resolved_count",
    }
    return project_counts(projects, tasks, bugs).withColumnsRenamed(feed_names)


def project_task_progress(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """``projects`` with task counts, and the share of done tasks in place of the hand-typed ``progress``."""
    counted = with_counts(
        projects.drop("progress"),
        tasks,
        "project_id",
        task_count=count("*"),
        task_done=count_status("done"),
    )
    return counted.withColumn("progress", percent("task_done", "task_count"))


def product_story_counts(products: DataFrame, stories: DataFrame) -> DataFrame:
    """``products`` with the number of their stories, whatever the status."""
    return with_counts(products, stories, "product_id", story_count=count("*"))
