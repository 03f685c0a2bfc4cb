"""File system helpers for sources and sinks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
MAX_BATCH_BYTES = 64 << 30


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream the files at ``location``, oldest first. ``options`` are passed to Spark's file source."""
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # By default, Spark silently skips backfilled files that are more than a week older than the newest file.
    options.setdefault("maxFileAge", "36500d")
    return spark.readStream.load(location, file_format, schema, **options)


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._new_path(self / name)

    def uri(self) -> str:
        """Return the normalized, fully qualified URI of the directory."""
        return self._fs.makeQualified(self._path("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def stamp(self, name: str) -> tuple[int, int]:
        """Return the modification time and size of a file or subdirectory, to detect when it is replaced."""
        status = self._fs.getFileStatus(self._path(name))
        return status.getModificationTime(), status.getLen()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._path(name))
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def move(self, name: str, target: str) -> None:
        """Rename a fully written file or directory into place, so that readers never see partial output."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target):
            raise FileExistsError(f"{self / target} was written by someone else")
        if not self._fs.rename(self._path(name), self._path(target)):
            raise OSError(f"could not rename {self / name} to {self / target}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"_unfinished-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)


class OwnFolder(Folder):
    """A directory with a unique random name. Only directories created by this run are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)

    def remove_on_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path(""))


class ManagedCheckpoint(Folder):
    """Takes a reliable checkpoint of ``rows`` and manages the directory that Spark creates for it."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()
        super().__init__(
            rows.sparkSession,
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
        )

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)


class ManagedRddCheckpoint(Folder):
    """Takes a reliable checkpoint of an RDD and manages its directory. No job may have run on the RDD yet."""

    def __init__(self, spark: SparkSession, rows: RDD):
        if rows.isCheckpointed():
            raise ValueError("the RDD has a checkpoint that was taken elsewhere")
        rows.checkpoint()
        rows.count()
        super().__init__(spark, rows.getCheckpointFile())

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)
