"""Queries that run the change job on the full request log or a subset of it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sprintlake.changes.entities import BUG, STORY, TASK, EntitySpec
from sprintlake.jobs import changes
from sprintlake.operators.joins import union_all
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.store import Snapshot
from sprintlake.sources.tables import read_table


def _apply_changes(
    spark: SparkSession,
    folder: str,
    entities: Sequence[str] | None = None,
    operations: Sequence[str] | None = None,
) -> Snapshot:
    requests = read_table(spark, folder, "change_requests")
    return changes.apply_change_log(
        spark, folder, requests, scratch_folder(spark, "store"), entities, operations
    )


def _union_work_items(snapshot: Snapshot, *entities: EntitySpec) -> DataFrame:
    """Union work item tables, renaming a task's ``name`` to ``title`` and casting ``priority`` to string."""
    return union_all(
        snapshot.read(entity.table)
        .withColumnRenamed("name", "title")
        .withColumns(
            {"entity": lit(entity.name), "priority": col("priority").cast("string")}
        )
        for entity in entities
    )


def apply_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full log to all seven tables and return the outcome of each request."""
    return (
        _apply_changes(spark, folder)
        .read(changes.OUTCOMES)
        .select("seq", "entity", "op", "outcome")
    )


def insert_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the requested tasks, bugs and stories, and return the stored rows with defaults and generated ids."""
    snapshot = _apply_changes(spark, folder, ["task", "bug", "story"], ["create"])
    inserted_df = snapshot.read(changes.CREATED).join(
        _union_work_items(snapshot, TASK, BUG, STORY), ["entity", "id"]
    )
    foreign_keys = ("project_id", "product_id", "assigned_to")
    detail_cols = (
        "status",
        "priority",
        "severity",
        "estimate",
        "deadline",
        "created_by",
        "created_at",
    )
    return inserted_df.select(
        "seq", "entity", "id", "title", *foreign_keys, *detail_cols
    )


def reject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each new user, product, project and department was accepted, invalid or a duplicate."""
    outcomes = _apply_changes(
        spark, folder, ["user", "product", "project", "department"], ["create"]
    ).read(changes.OUTCOMES)
    outcome_expr = "CASE outcome WHEN 'applied' THEN 'accepted' WHEN 'duplicate' THEN reason ELSE outcome END AS outcome"
    return outcomes.selectExpr("seq", "entity", "unique_value", outcome_expr)


def apply_story_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stories after applying partial updates."""
    return _apply_changes(spark, folder, ["story"], ["update"]).read("stories")


def apply_project_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the projects after applying partial updates."""
    return _apply_changes(spark, folder, ["project"], ["update"]).read("projects")


def apply_task_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tasks after applying partial updates, with the timestamp of their first completion."""
    return _apply_changes(spark, folder, ["task"], ["update"]).read("tasks")


def apply_bug_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bugs after applying partial updates, with the timestamps of their first resolution and closure."""
    return _apply_changes(spark, folder, ["bug"], ["update"]).read("bugs")


def delete_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delete requests and return the remaining tasks and bugs."""
    snapshot = _apply_changes(spark, folder, ["task", "bug"], ["delete"])
    return _union_work_items(snapshot, TASK, BUG).select(
        "entity", "id", "project_id", "assigned_to", "status"
    )
