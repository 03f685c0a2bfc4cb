"""Distribute this library to the executors for the few steps that run Python code on them."""

from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import sprintlake
from sprintlake.sources.files import OwnFolder
from sprintlake.sources.scratch import ensure_checkpoint_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors via the shared checkpoint directory, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(sprintlake.__file__).parent
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = OwnFolder(spark, ensure_checkpoint_dir(spark), "library")
    folder.remove_on_exit()
    folder.write_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / f"{folder.name}.zip")
    _shipped_contexts.add(spark.sparkContext)
