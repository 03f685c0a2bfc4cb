"""Rollups of member counts and open work over the department hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from sprintlake.operators.joins import with_lookups
from sprintlake.operators.members import with_open_work
from sprintlake.operators.rollups import with_counts
from sprintlake.sources.scratch import materialize


def resolve_department_ancestors(departments: DataFrame) -> DataFrame:
    """Return each department's ancestor path as ``line``: its own ID and every distinct ID reachable via ``parent_id``.

    Uses pointer jumping: each iteration appends the next ancestor's path, doubling the distance covered, so a
    hierarchy of depth d takes about log2(d) iterations. A path ends at a missing parent or a cycle.
    """
    paths = departments.selectExpr(
        "id", "array(id) AS line", "nullif(parent_id, id) AS above"
    )
    while not paths.filter(col("above").isNotNull()).isEmpty():
        ancestor_paths = paths.selectExpr(
            "id AS above", "line AS onward_line", "above AS beyond"
        )
        extended_paths = with_lookups(paths, {"above": ancestor_paths}).selectExpr(
            "id", "coalesce(array_union(line, onward_line), line) AS line", "beyond"
        )
        paths = materialize(
            extended_paths.selectExpr(
                "id", "line", "IF(array_contains(line, beyond), NULL, beyond) AS above"
            )
        )
    return paths.drop("above")


def department_workload_rollup(
    departments: DataFrame, users: DataFrame, tasks: DataFrame, bugs: DataFrame
) -> DataFrame:
    """Count the departments, members, open tasks and active bugs in each department's subtree.

    Work is pre-aggregated per department, so only those totals are exploded across ancestors.
    """
    direct_counts = with_counts(
        resolve_department_ancestors(departments),
        with_open_work(users, tasks, bugs),
        "department_id",
        members=count("*"),
        tasks=F.sum("my_tasks"),
        bugs=F.sum("my_bugs"),
    )
    return with_counts(
        departments.select("id", "name"),
        direct_counts.withColumn("head", explode("line")),
        "head",
        department_count=count("*"),
        member_count=F.sum("members"),
        open_tasks=F.sum("tasks"),
        active_bugs=F.sum("bugs"),
    ).withColumnRenamed("id", "department_id")
