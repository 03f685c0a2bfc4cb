"""JDBC source for the tracker database and JDBC sink for a warehouse database.

Pass credentials in ``options`` or the URL. The database's JDBC driver must be on the classpath.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from sprintlake.functions.times import to_utc_ntz
from sprintlake.functions.values import row_digest
from sprintlake.sources.schemas import validate_schema, column_types


class JdbcTables:
    """Reads tracker tables over JDBC, splitting each into ``connections`` partitions by key range.

    ``names`` maps tracker table names to database table names where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        names: Mapping[str, str] | None = None,
        connections: int = 16,
        options: Mapping[str, str] | None = None,
    ):
        self._names = names or {}
        self._connections = connections
        self._load = partial(read_jdbc, spark, url, **(options or {}))

    def read(self, table: str) -> DataFrame:
        """Read only the declared columns, so that others, such as password hashes, never leave the database."""
        declared_types = column_types(table)
        key = next(
            column for column, dtype in declared_types.items() if dtype == "bigint"
        )
        name = self._names.get(table, table)
        validate_schema(table, self._load(dbtable=name).schema)
        min_key, max_key = self._load(
            query=f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {name}"
        ).first()
        df = self._load(
            dbtable=name,
            partitionColumn=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self._connections,
        )
        return df.select(
            *(
                col(column).cast(dtype).alias(column)
                for column, dtype in declared_types.items()
            )
        )


def read_jdbc(spark: SparkSession, url: str, **options: object) -> DataFrame:
    """Read a ``dbtable`` or ``query``, interpreting ``timestamp_ntz`` columns as UTC."""
    df = spark.read.load(
        format="jdbc",
        **{"url": url, "fetchsize": "10000", "preferTimestampNTZ": "true", **options},
    )
    ntz_columns = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    utc_casts = {
        name: concat(df[name].cast("string"), lit("Z")).cast("timestamp")
        for name in ntz_columns
    }
    return df.withColumns(utc_casts)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite or append to a database table, creating it if it does not exist.

    Where the database supports it, overwriting truncates the table instead of dropping it, which preserves
    its indexes and grants.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    properties = {
        "truncate": "true",
        "batchsize": "10000",
        "numPartitions": str(connections),
        **(options or {}),
    }
    df.write.jdbc(url, table, mode, properties)


class DatabaseTable:
    """A database table with one row per ``key``, maintained by upserts in portable SQL.

    Databases differ in how they compare case and trailing spaces, and in the maximum length of an indexed string,
    so rows are matched on a separate column holding a hash of the key. Timestamps are stored in UTC without a
    time zone.
    """

    KEY_DIGEST = "key_digest"

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        key: Sequence[str],
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._name = name
        self._key = key
        self._options = dict(options or {})

    def create_missing(self, schema: str) -> None:
        """Create the table from ``schema``, and its unique index, if they do not exist."""
        self._write(
            self._spark.createDataFrame([], schema).limit(0), self._name, "append"
        )
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                self._name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self._name
            )
            indexes = metadata.getIndexInfo(
                connection.getCatalog(), connection.getSchema(), stored_name, True, True
            )
            if not indexes.next():
                digest = _quote_identifier(connection, self.KEY_DIGEST)
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {self._name}_key ON {self._name} ({digest})"
                )

    def upsert(self, df: DataFrame, preserve_columns: Sequence[str] = ()) -> None:
        """Insert rows with new keys and replace existing rows, keeping the stored values of ``preserve_columns``.

        The executors write to a staging table, which is merged into the target in one transaction. This is idempotent.
        """
        target = self._name
        staging = f"{self._name}_staged"
        self._write(df, staging, "overwrite")
        with self._transaction() as connection:
            execute = connection.createStatement().execute
            quote = partial(_quote_identifier, connection)
            digest = quote(self.KEY_DIGEST)
            columns = ", ".join(map(quote, [*df.columns, self.KEY_DIGEST]))
            match_clause = f"FROM {target} WHERE {target}.{digest} = {staging}.{digest}"
            for column in map(quote, preserve_columns):
                execute(
                    f"UPDATE {staging} SET {column} = (SELECT {column} {match_clause}) WHERE EXISTS (SELECT 1 {match_clause})"
                )
            execute(
                f"DELETE FROM {target} WHERE {digest} IN (SELECT {digest} FROM {staging})"
            )
            execute(f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}")

    def read(self) -> DataFrame:
        return read_jdbc(
            self._spark, self._url, dbtable=self._name, **self._options
        ).drop(self.KEY_DIGEST)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        ntz_casts = {
            name: to_utc_ntz(name) for name, dtype in df.dtypes if dtype == "timestamp"
        }
        keyed_df = df.withColumn(self.KEY_DIGEST, row_digest(*self._key)).withColumns(
            ntz_casts
        )
        options = {
            "createTableColumnTypes": f"{self.KEY_DIGEST} VARCHAR(64)",
            **self._options,
        }
        write_jdbc(keyed_df, self._url, table, mode, options=options)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._options)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _quote_identifier(connection: JavaObject, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"
