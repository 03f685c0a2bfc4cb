"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no MERGE, and overwriting a folder leaves it unreadable until the write ends. So a job
writes new folders and then publishes a small JSON manifest that lists the current folders of each table::

    with store.commit() as draft:
        draft.replace("project_health", df)
    store.read("project_health")

If a job stops before the end of the block, nothing is committed. Concurrent writers are not supported.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from sprintlake.session import run_in_parallel, empty_dataframe
from sprintlake.sources.files import Folder, OwnFolder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "partition"
_DEFAULT_PARTITION = "all"
# An append compacts any partition that spans this many folders, to limit the number of small files.
_MOST_FOLDERS = 32


def get_distinct_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition values (such as dates or bucket numbers) in ``df``."""
    return [
        row[0] for row in df.select(partition_expr.cast("string")).distinct().collect()
    ]


class Snapshot:
    """One version of a store: its tables, and the ``notes`` metadata in which jobs record their progress."""

    def __init__(self, store: "Store"):
        self._store = store
        self.version = store.latest_version()
        manifest = (
            json.loads(store.folder.read_text(_version_file_path(self.version)))
            if self.version
            else {}
        )
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def is_of(self, store: "Store") -> bool:
        return self._store.folder.uri() == store.folder.uri()

    def has(self, table: str) -> bool:
        return table in self.tables

    def locations(
        self, table: str, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the Parquet paths of the whole table or of the given partitions, readable by any engine."""
        if not self.has(table):
            raise LookupError(f"{self._store.folder.location} has no table {table}")
        folders_by_partition = self.tables[table]["partitions"]
        partition_keys = folders_by_partition if partitions is None else partitions
        return [
            self._store.folder / folder
            for key in partition_keys
            for folder in folders_by_partition.get(key, ())
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        locations = self.locations(table, partitions)
        spark = self._store.spark
        schema = self.tables[table]["schema"]
        return (
            spark.read.schema(schema).parquet(*locations)
            if locations
            else empty_dataframe(spark, schema)
        )

    def is_blank(self, table: str) -> bool:
        """Return whether the table has no data files, using only the manifest."""
        return not self.tables[table]["partitions"]

    def touched(self, table: str, df: DataFrame, partition_expr: Column) -> list[str]:
        """Return the partitions affected by ``df``, or an empty list if the table has no data files."""
        return (
            [] if self.is_blank(table) else get_distinct_partitions(df, partition_expr)
        )

    def folders(self) -> set[str]:
        """Return the names of the store's subfolders that this version references."""
        partitions = (
            folders
            for table in self.tables.values()
            for folders in table["partitions"].values()
        )
        return {
            folder.partition("/")[0] for folders in partitions for folder in folders
        }


class Draft(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, and creates a table on the first write.

    ``partition_expr`` is the expression that a table is partitioned by. Rows are shuffled by it before they are
    written, unless the caller marks them as ``pre_partitioned``.
    """

    def drop(self, *tables: str) -> None:
        """Drop the tables from this version."""
        for table in tables:
            self.tables.pop(table, None)

    def clear(self, table: str) -> None:
        """Truncate the table, keeping its schema."""
        self.tables[table]["partitions"] = {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        pre_partitioned: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self.drop(table)
        if partition_expr is None:
            self.put(table, df, _DEFAULT_PARTITION)
        else:
            self._exchange(table, [], df, partition_expr, pre_partitioned)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self._store.spark,
            [partial(self.replace, *entry) for entry in tables.items()],
        )

    def replace_partitions(
        self,
        table: str,
        stale_partitions: list[str],
        df: DataFrame,
        partition_expr: Column,
    ) -> None:
        """Drop ``stale_partitions`` and add ``df``, which may be partitioned differently."""
        self._exchange(table, stale_partitions, df, partition_expr, False)

    def put(self, table: str, df: DataFrame, partition: str) -> None:
        """Overwrite one named partition with ``df``, such as a single run's output in an incremental table."""
        folder = self._store.new_folder(table)
        df.write.parquet(folder.location)
        self._partitions(table, df)[partition] = [folder.name]

    def merge(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        merge_fn: MergeFunction,
        pre_partitioned: bool = False,
    ) -> None:
        """Rewrite only the partitions affected by ``df``, as ``merge_fn(existing_df, df)``."""
        affected_partitions = self.touched(table, df, partition_expr)
        self._exchange(
            table,
            affected_partitions,
            merge_fn(self.read(table, affected_partitions), df),
            partition_expr,
            pre_partitioned,
        )

    def append(self, table: str, df: DataFrame, partition_expr: Column) -> None:
        """Append ``df`` to the table, compacting any partitions that span too many folders."""
        to_compact = [
            key
            for key, folders in self._partitions(table, df).items()
            if len(folders) >= _MOST_FOLDERS
        ]
        self._exchange(
            table,
            to_compact,
            df.unionByName(self.read(table, to_compact)) if to_compact else df,
            partition_expr,
            False,
        )

    def _exchange(
        self,
        table: str,
        stale_partitions: list[str],
        df: DataFrame,
        partition_expr: Column,
        pre_partitioned: bool,
    ) -> None:
        folder = self._store.new_folder(table)
        keyed_df = df.withColumn(_PARTITION_COLUMN, partition_expr.cast("string"))
        # Rebalancing writes few files per partition while still splitting a skewed partition across tasks.
        keyed_df = (
            keyed_df
            if pre_partitioned
            else keyed_df.hint("rebalance", _PARTITION_COLUMN)
        )
        keyed_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.location)
        partitions = self._partitions(table, df)
        for key in stale_partitions:
            partitions.pop(key, None)
        for child in folder.children():
            partitions.setdefault(
                child.removeprefix(f"{_PARTITION_COLUMN}="), []
            ).append(f"{folder.name}/{child}")

    def _partitions(self, table: str, df: DataFrame) -> dict[str, list[str]]:
        return self.tables.setdefault(
            table, {"schema": df.schema.toDDL(), "partitions": {}}
        )["partitions"]


class Store:
    """A versioned set of tables under ``location``.

    A long-running job retains the folders that it wrote for ``keep_seconds`` after replacing them, which
    gives readers of older versions time to finish. Folders written by other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, location: str, keep_seconds: float = 3600):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._keep_seconds = keep_seconds
        self._version = 0
        self._own: dict[str, OwnFolder] = {}
        self._replaced: deque[tuple[float, OwnFolder]] = deque()

    def latest_version(self) -> int:
        """Return the latest version number, which equals the number of commits so far."""
        if not self._version:
            manifest_files = self.folder.children(VERSIONS_DIR)
            self._version = max(
                (int(name.removesuffix(".json")) for name in manifest_files), default=0
            )
        while self.folder.exists(_version_file_path(self._version + 1)):
            self._version += 1
        return self._version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version, for consistent reads across tables."""
        return Snapshot(self)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Yield a draft and commit it as the next version if the block exits without an error."""
        draft = Draft(self)
        previous_folders = draft.folders()
        yield draft
        manifest = json.dumps(
            {"tables": draft.tables, "notes": draft.notes}, ensure_ascii=False
        )
        self.folder.write_text(_version_file_path(draft.version + 1), manifest)
        self._free(previous_folders - draft.folders())

    def create_missing(self, schemas: Mapping[str, str]) -> None:
        """Create an empty table for each entry in ``schemas`` that does not exist yet."""
        if not all(map(self.snapshot().has, schemas)):
            with self.commit() as draft:
                for table, schema in schemas.items():
                    draft.tables.setdefault(table, {"schema": schema, "partitions": {}})

    def new_folder(self, prefix: str) -> OwnFolder:
        """Allocate a folder in the store for data that is about to be committed."""
        folder = OwnFolder(self.spark, self.folder.location, prefix)
        self._own[folder.name] = folder
        return folder

    def unused_folders(self) -> list[str]:
        """List table folders that the current version does not reference. Call only while no job is writing."""
        snapshot = self.snapshot()
        table_folders = {
            name
            for name in self.folder.children()
            if snapshot.has(name.rpartition("-")[0])
        }
        return [
            self.folder / name for name in sorted(table_folders - snapshot.folders())
        ]

    def _free(self, replaced_folders: set[str]) -> None:
        now = time.monotonic()
        self._replaced.extend(
            (now, self._own.pop(name)) for name in replaced_folders if name in self._own
        )
        while self._replaced and now - self._replaced[0][0] >= self._keep_seconds:
            self._replaced.popleft()[1].remove()


def _version_file_path(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:010d}.json"
