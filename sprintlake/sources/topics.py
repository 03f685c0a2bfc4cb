"""The message feed, backed by Kafka or by a folder that emulates it.

Messages are sent as ``(topic, entity_id, msg_key, msg_value, sent_at)`` and read back as records with
the ``topic_records`` schema.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    substr,
    timestamp_micros,
    unix_micros,
)

from sprintlake.functions.values import recode
from sprintlake.sources.append_table import DELIVERY_COLUMN, AppendTable
from sprintlake.sources.schemas import column_types

TOPICS = ("tasks", "bugs", "projects", "events")
RECORD_COLUMNS = tuple(column_types("topic_records"))
RECORD_KEY_COLUMNS = ("topic", "partition_no", "offset_no")
_KAFKA_SCHEME = "kafka://"
_KAFKA_BATCH_RECORDS = 200_000_000
_TIME_HEADER = "sent_at_micros"


class Topics(Protocol):
    def send(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish ``messages``. ``delivery_id`` identifies the delivery, so that retries can be detected."""

    def read(self) -> DataFrame:
        """Read the records currently in all topics as a batch."""

    def stream(self, **options: object) -> DataFrame:
        """Stream the records of all topics, starting from the earliest offsets by default."""


class FolderTopics:
    """File-based topics with one subfolder per topic. Sending is exactly-once per delivery id."""

    def __init__(self, spark: SparkSession, location: str):
        schema = "partition_no bigint, offset_no bigint, msg_key string, msg_value string, sent_at timestamp"
        self._table = AppendTable(spark, location, schema, "topic")

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        """Write ``messages`` as the next partition of each topic, using their entity ids as offsets.

        This gives every record a unique key without assigning row numbers, which would require a sort.
        """
        next_partition = {topic: len(self._table.deliveries(topic)) for topic in TOPICS}
        position_columns = {
            "partition_no": recode("topic", next_partition).cast("bigint"),
            "offset_no": col("entity_id"),
        }
        self.forward(messages.withColumns(position_columns), delivery_id)

    def forward(self, records: DataFrame, delivery_id: str) -> None:
        """Append records from another feed unchanged."""
        self._table.append(records.select(*RECORD_COLUMNS), delivery_id)

    def read(self) -> DataFrame:
        """Read all stored records along with their delivery ids."""
        return self._table.read().select(*RECORD_COLUMNS, DELIVERY_COLUMN)

    def stream(self, **options: object) -> DataFrame:
        return self._table.stream(**options).select(*RECORD_COLUMNS)


class KafkaTopics:
    """Kafka topics named ``<prefix><topic>``. Requires Spark's Kafka connector; sending is at-least-once."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        prefix: str = "",
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._prefix = prefix
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def send(self, messages: DataFrame, delivery_id: str) -> None:
        self.to_kafka(messages, delivery_id).write.save(format="kafka", **self._options)

    def read(self) -> DataFrame:
        return self.from_kafka(
            self._spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self, **options: object) -> DataFrame:
        reader_options = (
            {"maxOffsetsPerTrigger": _KAFKA_BATCH_RECORDS}
            | self._subscription()
            | options
        )
        return self.from_kafka(
            self._spark.readStream.load(format="kafka", **reader_options)
        )

    def _subscription(self) -> dict[str, object]:
        return {
            "subscribe": ",".join(self._prefix + topic for topic in TOPICS),
            "startingOffsets": "earliest",
            "includeHeaders": True,
            # Topics have few partitions, so split each across several Spark tasks for more parallelism.
            "minPartitions": self._spark.sparkContext.defaultParallelism,
            **self._options,
        }

    def to_kafka(self, messages: DataFrame, delivery_id: str) -> DataFrame:
        """Convert ``messages`` to the Kafka sink schema. The sink cannot set timestamps, so they go in a header."""
        header_values = {
            DELIVERY_COLUMN: lit(delivery_id),
            _TIME_HEADER: unix_micros("sent_at").cast("string"),
        }
        headers = (
            struct(
                lit(key).alias("key"), header_values[key].cast("binary").alias("value")
            )
            for key in header_values
        )
        return messages.select(
            concat(lit(self._prefix), "topic").alias("topic"),
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(*headers).alias("headers"),
        )

    def from_kafka(self, df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to records, using Kafka's timestamp if another producer omitted the header."""
        time_header = get(
            F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
        )["value"]
        sent_at = coalesce(
            timestamp_micros(time_header.cast("string").try_cast("bigint")), "timestamp"
        )
        return df.select(
            substr("topic", lit(len(self._prefix) + 1)).alias("topic"),
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
            sent_at.alias("sent_at"),
        )


def open_topics(spark: SparkSession, topics: str | Topics) -> Topics:
    """Open the topics at ``kafka://<servers>[/<prefix>]`` or in a folder. Open topics are returned unchanged."""
    if not isinstance(topics, str):
        return topics
    if topics.startswith(_KAFKA_SCHEME):
        bootstrap_servers, _, prefix = topics.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaTopics(spark, bootstrap_servers, prefix)
    return FolderTopics(spark, topics)
