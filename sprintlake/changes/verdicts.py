"""Validate change requests and determine which are applied and why the rest are rejected.

Requests only conflict when they share an *entity key* (the ``subject`` column): the id of the row being updated
or deleted, or the unique value being inserted. Each outcome depends on two properties of that key: whether it
already exists in the table, and which request first deleted or inserted it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from sprintlake.changes.entities import Action, EntitySpec
from sprintlake.functions import json_fields
from sprintlake.operators.joins import union_all, with_lookups
from sprintlake.session import empty_dataframe

APPLIED = "applied"


def _dispatch_by_action_sql(
    actions: Sequence[Action], build_sql: Callable[[EntitySpec, str], str | None]
) -> str:
    """Build a CASE expression over entity and operation; each branch is ``build_sql``'s result, or NULL for None."""
    cases = (
        f"WHEN entity = {entity.name!r} AND op = {op!r} THEN {build_sql(entity, op) or 'NULL'}"
        for entity, op in actions
    )
    return f"CASE {' '.join(cases)} END"


def _validation_error_sql(entity: EntitySpec, op: str) -> str | None:
    """Build SQL for the first validation error in a create or update, independent of other requests."""
    if op == "delete":
        return None
    errors = {f"NOT ({json_fields.IS_OBJECT})": "body is not a JSON object"}
    for name in entity.body_fields(op):
        errors[json_fields.is_mistyped(name, entity.types[name])] = (
            f"{name} is not of type {entity.types[name]}"
        )
        if name in entity.required:
            errors[json_fields.is_json_null(name)] = f"{name} is required"
    for name in entity.required if op == "create" else ():
        is_present = (
            f"{name} IS NOT NULL"
            if name in entity.from_request
            else json_fields.is_supplied(name)
        )
        errors[f"NOT ({is_present})"] = f"{name} is required"
    return f"CASE {' '.join(f'WHEN {condition} THEN {message!r}' for condition, message in errors.items())} END"


def _target_id_sql(entity: EntitySpec, op: str) -> str | None:
    return None if op == "create" else entity.target


def _unique_value_sql(entity: EntitySpec, op: str) -> str | None:
    return (
        json_fields.get_validated_value(entity.unique, "string")
        if op == "create" and entity.unique
        else None
    )


def validate_requests(requests: DataFrame, actions: Sequence[Action]) -> DataFrame:
    """Validate each request independently.

    Adds ``supported`` (whether it is one of ``actions``), ``fault`` (the validation error, if any), ``target``
    (the id of the row to change) and, for a valid create, the ``unique_value`` that it would insert.
    """
    fields = sorted({name for entity, op in actions for name in entity.body_fields(op)})
    parsed = (
        json_fields.with_json_object(requests, "body", fields) if fields else requests
    )
    # With codegen, the checks for all entities would produce one method too large for the JVM to compile.
    # Wrapping them in a lambda forces interpreted evaluation, which is several times faster in this case.
    error_sql = f"transform(array(0), unused -> CAST({_dispatch_by_action_sql(actions, _validation_error_sql)} AS STRING))[0]"
    return parsed.withColumn("fault", expr(error_sql)).selectExpr(
        *requests.columns,
        f"{_dispatch_by_action_sql(actions, lambda *_: 'true')} IS TRUE AS supported",
        "fault",
        f"CAST({_dispatch_by_action_sql(actions, _target_id_sql)} AS BIGINT) AS target",
        f"CAST(IF(fault IS NULL, {_dispatch_by_action_sql(actions, _unique_value_sql)}, NULL) AS STRING) AS unique_value",
    )


def _entity_key_sql(
    entity: str, target: str = "NULL", unique_value: str = "NULL"
) -> str:
    """Build SQL for the entity key as a string, such as ``task#12`` or ``user=ash``; null if there is no key."""
    return f"{entity} || coalesce('#' || {target}, '=' || {unique_value}) AS subject"


def _get_entity_key_states(
    requests: DataFrame, tables: Mapping[str, DataFrame], actions: Sequence[Action]
) -> DataFrame:
    """For each requested entity key, return whether it ``existed`` and the ``first_seq`` to delete or insert it."""
    first_seq = F.min(when(col("op") != "update", col("seq"))).alias("first_seq")
    first_seq_by_key = (
        requests.filter(col("subject").isNotNull()).groupBy("subject").agg(first_seq)
    )
    lookups = {
        (entity.name, entity.table, "id", "target")
        for entity, op in actions
        if op != "create"
    }
    entities_with_unique_key = (
        entity for entity, op in actions if op == "create" and entity.unique
    )
    lookups |= {
        (entity.name, entity.table, entity.unique, "unique_value")
        for entity in entities_with_unique_key
    }
    existing_key_dfs = []
    for entity, table, table_col, join_key in sorted(lookups):
        # Semi-join on the key's native type first, so that only the requested keys are converted to strings.
        requested_keys = (
            requests.filter(col("entity") == entity).select(join_key).distinct()
        )
        matched_keys = (
            tables[table]
            .select(col(table_col).alias(join_key))
            .join(requested_keys, join_key, "left_semi")
        )
        existing_key_dfs.append(
            matched_keys.selectExpr(
                _entity_key_sql(f"'{entity}'", **{join_key: join_key}),
                "true AS existed",
            )
        )
    empty_df = empty_dataframe(requests.sparkSession, "subject string, existed boolean")
    return first_seq_by_key.join(
        union_all([empty_df, *existing_key_dfs]), "subject", "left"
    )


def resolve_request_outcomes(
    validated: DataFrame, tables: Mapping[str, DataFrame], actions: Sequence[Action]
) -> DataFrame:
    """Add an ``outcome`` to the output of :func:`validate_requests`, with a ``reason`` for rejected requests.

    Updates and deletes can only target rows already in ``tables``, not rows created by the same log.
    """
    is_edit = col("op") != "create"
    existed = coalesce("existed", lit(False))
    has_earlier_conflict = col("first_seq") < col("seq")
    rejection_rules = [
        (~col("supported"), "unsupported", "unsupported operation"),
        (is_edit & ~existed, "not_found", "unknown id"),
        (is_edit & has_earlier_conflict, "not_found", "already deleted"),
        (col("fault").isNotNull(), "invalid", col("fault")),
        (~is_edit & existed, "duplicate", "exists"),
        (~is_edit & has_earlier_conflict, "duplicate", "repeated"),
    ]
    outcome_columns = {
        "outcome": coalesce(
            *(when(condition, outcome) for condition, outcome, _ in rejection_rules),
            lit(APPLIED),
        ),
        "reason": coalesce(
            *(when(condition, reason) for condition, _, reason in rejection_rules)
        ),
    }
    keyed = validated.selectExpr(
        "*", _entity_key_sql("entity", "target", "unique_value")
    )
    enriched = with_lookups(
        keyed, {"subject": _get_entity_key_states(keyed, tables, actions)}, row_id="seq"
    )
    return enriched.withColumns(outcome_columns).drop(
        "supported", "fault", "subject", "existed", "first_seq"
    )
