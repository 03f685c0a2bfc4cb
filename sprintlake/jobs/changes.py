"""Job that applies a change request log to a tracker snapshot."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sprintlake.changes import merge, verdicts
from sprintlake.changes.entities import (
    ENTITIES,
    OPERATIONS,
    Action,
    EntitySpec,
    supported_actions,
)
from sprintlake.session import run_in_parallel
from sprintlake.sources.schemas import SCHEMAS
from sprintlake.sources.scratch import materialize, scratch_scope
from sprintlake.sources.store import Draft, Snapshot, Store
from sprintlake.sources.tables import Tables, open_tables, read_source

OUTCOMES = "request_outcomes"
REJECTED_REQUESTS = "refused_requests"
CREATED = "created_rows"


@scratch_scope()
def apply_change_log(
    spark: SparkSession,
    source: str | Tables,
    requests: str | DataFrame,
    store: str,
    entities: Sequence[str] | None = None,
    operations: Sequence[str] | None = None,
) -> Snapshot:
    """Apply ``requests`` (a DataFrame or Parquet path) to the ``source`` tables and write the results to ``store``.

    The same commit writes ``OUTCOMES`` (every request), ``REJECTED_REQUESTS`` (with reasons) and ``CREATED``
    (the id assigned to each create request). ``entities`` and ``operations`` filter the requests to process.

    The job is idempotent: rerunning it on the same source produces the same tables, and if the source is the
    store itself, requests that already have a recorded outcome are skipped.
    """
    actions = supported_actions(entities or ENTITIES, operations or OPERATIONS)
    if isinstance(requests, str):
        requests = spark.read.schema(SCHEMAS["change_requests"]).parquet(requests)
    for column, allowed_values in (("entity", entities), ("op", operations)):
        requests = (
            requests.filter(col(column).isin(*allowed_values))
            if allowed_values
            else requests
        )
    requests = requests.distinct()

    source_tables = open_tables(spark, source)
    target_store = Store(spark, store)
    in_place = isinstance(source_tables, Snapshot) and source_tables.is_of(target_store)
    if in_place and source_tables.has(OUTCOMES):
        requests = requests.join(source_tables.read(OUTCOMES), "seq", "left_anti")
    table_names = sorted({entity.table for entity, _ in actions})
    tables = dict(zip(table_names, read_source(spark, source_tables, *table_names)))
    outcomes = verdicts.resolve_request_outcomes(
        materialize(verdicts.validate_requests(requests, actions)), tables, actions
    )

    with target_store.commit() as draft:
        if not in_place:
            draft.drop(OUTCOMES, REJECTED_REQUESTS, CREATED)
        run_id = str(draft.version + 1)
        # This sort order enables data skipping when reading back the requests for a single table.
        draft.put(
            OUTCOMES, outcomes.sortWithinPartitions("outcome", "entity", "op"), run_id
        )
        _write_results(spark, draft, run_id, tables, actions)
    return draft


def _filter_applied(outcomes: DataFrame, *operations: str) -> DataFrame:
    return outcomes.filter(
        (col("outcome") == verdicts.APPLIED) & col("op").isin(*operations)
    )


def _get_used_ids(
    entity: EntitySpec, df: DataFrame, all_outcomes: DataFrame
) -> DataFrame:
    """Return existing and deleted ids. A sync would miss a row that reused a deleted id within its watermark."""
    deleted = _filter_applied(all_outcomes, "delete").filter(
        col("entity") == entity.name
    )
    return df.select("id").union(deleted.select("target"))


def _write_results(
    spark: SparkSession,
    draft: Draft,
    run_id: str,
    tables: Mapping[str, DataFrame],
    actions: Sequence[Action],
) -> None:
    outcomes = draft.read(OUTCOMES, [run_id])
    all_outcomes = draft.read(OUTCOMES)
    audit_logs = {
        REJECTED_REQUESTS: outcomes.filter(col("outcome") != verdicts.APPLIED)
    }
    used_ids = {
        entity.name: _get_used_ids(entity, tables[entity.table], all_outcomes)
        for entity, op in actions
        if op == "create"
    }
    creates = (
        materialize(merge.assign_ids(_filter_applied(outcomes, "create"), used_ids))
        if used_ids
        else None
    )
    if used_ids:
        audit_logs[CREATED] = creates.selectExpr("seq", "entity", "new_id AS id")

    def write_table(name: str) -> None:
        entity, operations = ENTITIES[name], {
            op for entity, op in actions if entity.name == name
        }
        df = tables[entity.table]
        if operations - {"create"}:
            df = merge.apply_edits(
                df, _filter_applied(outcomes, "update", "delete"), entity
            )
        if "create" in operations:
            df = df.unionByName(merge.build_insert_rows(creates, entity))
        draft.replace(entity.table, df)

    writes = [
        partial(write_table, name)
        for name in dict.fromkeys(entity.name for entity, _ in actions)
    ]
    run_in_parallel(
        spark,
        [
            *writes,
            *(
                partial(draft.put, table, df, run_id)
                for table, df in audit_logs.items()
            ),
        ],
    )
