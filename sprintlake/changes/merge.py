"""Apply valid change requests as inserts, updates and deletes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sprintlake.changes.entities import EntitySpec
from sprintlake.functions import json_fields
from sprintlake.functions.values import recode
from sprintlake.operators.joins import union_all
from sprintlake.operators.ordering import number_rows

# Struct of column versions: for each column, the seq of the request that set its value.
VERSIONS_COLUMN = "set_by"


def assign_ids(creates: DataFrame, used_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``new_id``: the entity's maximum id in ``used_ids`` plus the request's row number in ``seq`` order."""
    all_ids = union_all(
        ids.select(lit(name).alias("entity"), "id") for name, ids in used_ids.items()
    )
    max_ids = dict.fromkeys(used_ids, 0) | dict(
        all_ids.groupBy("entity").max("id").collect()
    )
    numbered = number_rows(creates, ["seq"], within=["entity"])
    return numbered.select(
        *creates.columns, (recode("entity", max_ids) + col("position")).alias("new_id")
    )


def build_insert_rows(creates: DataFrame, entity: EntitySpec) -> DataFrame:
    """Build the rows to insert into the entity's table from the output of :func:`assign_ids`, applying defaults."""
    source_exprs = {
        "id": "new_id",
        "created_by": "user_id",
        "created_at": "changed_at",
        "updated_at": "changed_at",
    }
    source_exprs |= {name: name for name in entity.from_request}
    source_exprs |= {
        name: json_fields.get_validated_value(name, entity.types[name])
        for name in entity.on_create
    }
    parsed = json_fields.with_json_object(
        creates.filter(col("entity") == entity.name), "body", entity.on_create
    )
    columns = [
        f"CAST({source_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in entity.types.items()
    ]
    return parsed.selectExpr(*columns).fillna(dict(entity.defaults))


def _updatable_columns(entity: EntitySpec) -> list[str]:
    return [
        *entity.on_update,
        *(["updated_at"] if "updated_at" in entity.types else []),
    ]


def compute_net_changes(edits: DataFrame, entity: EntitySpec) -> DataFrame:
    """Aggregate valid updates and deletes into one row per ``id``, with a ``deleted`` flag and a ``change`` struct.

    ``change`` holds a ``(seq, value)`` for each updated column: the latest value supplied or, for a status
    timestamp, the first time that status was set. These are plain min/max aggregates, so hot keys are partially
    aggregated before the shuffle and duplicate requests do not affect the result.
    """
    agg_specs = {
        name: (
            "max",
            json_fields.is_supplied(name),
            json_fields.get_validated_value(name, entity.types[name]),
        )
        for name in entity.on_update
    }
    agg_specs["updated_at"] = ("max", "op = 'update'", "changed_at")
    for ts_col, status in entity.stamps.items():
        agg_specs[ts_col] = (
            "min",
            f"{json_fields.get_validated_value('status', 'string')} = '{status}'",
            "changed_at",
        )
    agg_exprs = (
        f"{agg_func}(IF({condition}, struct(seq, {value} AS value), NULL)) AS {name}"
        for name, (agg_func, condition, value) in agg_specs.items()
    )
    # The body of a delete is never validated, so it must not be parsed.
    entity_edits = edits.filter(col("entity") == entity.name).withColumn(
        "body", expr("IF(op = 'update', body, NULL)")
    )
    parsed = json_fields.with_json_object(entity_edits, "body", entity.on_update)
    return parsed.groupBy(col("target").alias("id")).agg(
        expr("bool_or(op = 'delete') AS deleted"),
        expr(f"struct({', '.join(agg_exprs)}) AS change"),
    )


def combine_net_changes(changes: DataFrame, entity: EntitySpec) -> DataFrame:
    """Combine per-batch :func:`compute_net_changes` results into the net changes for the whole log."""
    agg_funcs = dict.fromkeys([*entity.on_update, "updated_at"], "max") | dict.fromkeys(
        entity.stamps, "min"
    )
    agg_sql = ", ".join(
        f"{agg_func}(change.{name}) AS {name}" for name, agg_func in agg_funcs.items()
    )
    return changes.groupBy("id").agg(
        expr("bool_or(deleted) AS deleted"), expr(f"struct({agg_sql}) AS change")
    )


def with_column_versions(df: DataFrame, entity: EntitySpec) -> DataFrame:
    """Add ``VERSIONS_COLUMN`` with every version initialized to null, ready for :func:`merge_changes`."""
    null_versions = (
        f"CAST(NULL AS BIGINT) AS {name}"
        for name in (*_updatable_columns(entity), *entity.stamps)
    )
    return df.withColumn(VERSIONS_COLUMN, expr(f"struct({', '.join(null_versions)})"))


def merge_changes(df: DataFrame, changes: DataFrame, entity: EntitySpec) -> DataFrame:
    """Merge the output of :func:`compute_net_changes` into ``df`` and update its ``VERSIONS_COLUMN``.

    By ``seq``, values are last-write-wins and status timestamps are first-write-wins, so the merge is idempotent
    and batches can be applied in any order. A status timestamp from the original row is never overwritten.
    """
    update_conditions = {
        name: f"change.{name} IS NOT NULL AND ({VERSIONS_COLUMN}.{name} IS NULL OR change.{name}.seq > {VERSIONS_COLUMN}.{name})"
        for name in _updatable_columns(entity)
    }
    for ts_col in entity.stamps:
        update_conditions[ts_col] = (
            f"change.{ts_col} IS NOT NULL AND ({ts_col} IS NULL OR change.{ts_col}.seq < {VERSIONS_COLUMN}.{ts_col})"
        )
    column_exprs = {
        name: f"IF({condition}, change.{name}.value, {name}) AS {name}"
        for name, condition in update_conditions.items()
    }
    version_exprs = (
        f"IF({condition}, change.{name}.seq, {VERSIONS_COLUMN}.{name}) AS {name}"
        for name, condition in update_conditions.items()
    )
    column_exprs[VERSIONS_COLUMN] = (
        f"struct({', '.join(version_exprs)}) AS {VERSIONS_COLUMN}"
    )
    return (
        df.join(changes.select("id", "deleted", "change"), "id", "left")
        .filter("deleted IS NOT TRUE")
        .selectExpr(*(column_exprs.get(name, name) for name in df.columns))
    )


def apply_edits(df: DataFrame, edits: DataFrame, entity: EntitySpec) -> DataFrame:
    """Apply a complete log of valid updates and deletes to ``df``."""
    return merge_changes(
        with_column_versions(df, entity), compute_net_changes(edits, entity), entity
    ).drop(VERSIONS_COLUMN)
