"""An append-only, partitioned file table that writes each batch (a "delivery") exactly once."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sprintlake.session import empty_dataframe
from sprintlake.sources.files import Folder, OwnFolder, stream_files

DELIVERY_COLUMN = "delivery"


class AppendTable:
    """An append-only table stored under ``location/<partition column>=<value>/delivery=<delivery ID>/``.

    Any Spark job can read the directory directly, in batch or as a stream. ``schema`` excludes
    the partition column, which is always a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_column: str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = f"{schema}, {partition_column} string, {DELIVERY_COLUMN} string"
        self._partition_column = partition_column
        self._format = file_format

    def append(self, df: DataFrame, delivery_id: str) -> None:
        """Append ``df`` idempotently under ``delivery_id``.

        Each partition is written to a staging directory and renamed into place. Retrying a delivery adds
        only the partitions that the previous attempt did not commit.
        """
        staging = OwnFolder(self._spark, self._folder.location, "_staging")
        try:
            df.write.format(self._format).partitionBy(self._partition_column).save(
                staging.location
            )
            for partition in staging.children():
                target = f"{partition}/{DELIVERY_COLUMN}={delivery_id}"
                if not self._folder.exists(target):
                    self._folder.move(f"{staging.name}/{partition}", target)
        finally:
            staging.remove()

    def deliveries(self, partition: str) -> list[str]:
        """Return the IDs of the deliveries that added rows to a partition."""
        delivery_dirs = self._folder.children(f"{self._partition_column}={partition}")
        return [name.removeprefix(f"{DELIVERY_COLUMN}=") for name in delivery_dirs]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the other partitions."""
        partition_dirs = self._folder.children()
        if partitions is not None:
            requested_dirs = {
                f"{self._partition_column}={value}" for value in partitions
            }
            partition_dirs = [name for name in partition_dirs if name in requested_dirs]
        if not partition_dirs:
            return empty_dataframe(self._spark, self._schema)
        paths = [self._folder / name for name in partition_dirs]
        return self._spark.read.load(
            paths, self._format, self._schema, basePath=self._folder.location
        )

    def stream(self, **options: object) -> DataFrame:
        """Stream the whole table, oldest files first. ``options`` are passed to Spark's file source."""
        self._folder.create()
        return stream_files(
            self._spark, self._folder.location, self._schema, self._format, **options
        )
