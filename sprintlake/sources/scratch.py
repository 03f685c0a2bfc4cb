"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sprintlake.sources.files import ManagedCheckpoint, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scoped_folders: ContextVar[list[OwnFolder | ManagedCheckpoint] | None] = ContextVar(
    "scoped_folders", default=None
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a local directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _create_local_folder(spark)
        )
    return context.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = OwnFolder(spark, tempfile.gettempdir(), "sprintlake")
    folder.remove_on_exit()
    return folder.location


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, empty shared folder, removed when the application or enclosing :func:`scratch_scope` exits."""
    folder = OwnFolder(spark, ensure_checkpoint_dir(spark), prefix)
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        folder.remove_on_exit()
    else:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit, so that a long-lived session does not run out of storage."""
    folders: list[OwnFolder | ManagedCheckpoint] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint that preserves partitioning and order, and is deleted with the enclosing scope."""
    ensure_checkpoint_dir(df.sparkSession)
    managed_checkpoint = ManagedCheckpoint(df)
    scoped_folders = _scoped_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(managed_checkpoint)
    return managed_checkpoint.rows


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic values and gives Spark accurate size
    statistics. Unlike a checkpoint, the copy supports column pruning.
    """
    spark = df.sparkSession
    location = f"{scratch_folder(spark, 'materialized')}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
