from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, unix_micros

from sprintlake.functions.times import timestamp_literal
from sprintlake.jobs.load import export_tables
from sprintlake.operators.feed import encode_records
from sprintlake.plans.marts.queries import project_health
from sprintlake.session import run_in_parallel
from sprintlake.sources import scratch
from sprintlake.sources.files import Folder
from sprintlake.sources.jdbc import JdbcTables
from sprintlake.sources.schemas import SchemaError, column_types
from sprintlake.sources.store import Store
from sprintlake.sources.tables import open_tables
from sprintlake.sources.topics import open_topics
from tests.support import to_arrow_table, frame, to_sorted_tuples, write_tables


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["1"], "name": ["Lab"], "sort": [1.5]}),
        tmp_path / "departments.parquet",
    )
    with pytest.raises(SchemaError) as exc_info:
        open_tables(spark, str(tmp_path)).read("departments")
    assert str(exc_info.value) == (
        "departments.id is string, expected bigint; departments.parent_id is missing; "
        "departments.sort is double, expected int"
    )


def test_query_raises_schema_error_after_column_is_dropped(spark, tmp_path):
    source_dir = write_tables(tmp_path)
    project_health(spark, source_dir)
    pq.write_table(
        to_arrow_table("tasks", []).drop_columns("status"), tmp_path / "tasks.parquet"
    )
    with pytest.raises(SchemaError, match="tasks.status is missing"):
        project_health(spark, source_dir)


def test_read_uses_source_table_name_mapping(spark, tmp_path):
    pq.write_table(
        to_arrow_table("stories", [{"id": 3}]), tmp_path / "app_story.parquet"
    )
    source = open_tables(
        spark, str(tmp_path), {"stories": "app_story", "tasks": "app_task"}
    )
    assert to_sorted_tuples(source.read("stories"), "id") == [(3,)]
    with pytest.raises(SchemaError, match="table tasks is missing.*app_task"):
        source.read("tasks")


def test_read_upcasts_narrow_types_and_drops_extra_columns(spark, tmp_path):
    int32_values = pa.array([7], pa.int32())
    columns = {
        "extra": ["x"],
        "id": int32_values,
        "name": ["Lab"],
        "parent_id": int32_values,
        "sort": int32_values,
    }
    pq.write_table(pa.table(columns), tmp_path / "departments.parquet")
    departments_df = open_tables(spark, str(tmp_path)).read("departments")
    assert dict(departments_df.dtypes) == column_types(
        "departments"
    ) and to_sorted_tuples(departments_df) == [(7, "Lab", 7, 7)]


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, activities=[{"id": 1, "created_at": datetime(1970, 1, 1, 0, 0, 1)}]
    )
    assert (
        open_tables(spark, source_dir)
        .read("activities")
        .select(unix_micros("created_at"))
        .first()[0]
        == 1_000_000
    )


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.scratch_folder(
        spark, "test"
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        (scoped_path,) = run_in_parallel(
            spark, [lambda: scratch.materialize(outer_df).inputFiles()[0]]
        )
        assert Folder(spark, scoped_path).exists()
    assert not Folder(spark, scoped_path).exists() and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_records_round_trip_through_kafka_columns(spark):
    kafka = open_topics(spark, "kafka://broker.invalid:9092/tracker_")
    sent_at = datetime(2024, 5, 6, 7, 8, 9, 10)
    messages_df = encode_records(
        frame(spark, "departments", [{"id": 5, "name": "研发"}]),
        "tasks",
        timestamp_literal(sent_at),
    )
    produced_df = kafka.to_kafka(messages_df, "sync-1")
    assert to_sorted_tuples(produced_df, "topic", "key") == [("tracker_tasks", "5")]
    metadata_exprs = ("2 partition", "9L offset", "timestamp_seconds(0) timestamp")
    consumed_df = produced_df.selectExpr(
        "topic", "binary(key) key", "binary(value) value", "headers", *metadata_exprs
    )
    records_df = kafka.from_kafka(consumed_df)
    expected_value = '{"id":5,"name":"研发","parent_id":null,"sort":null}'
    assert records_df.dtypes == list(column_types("topic_records").items())
    assert to_sorted_tuples(records_df) == [
        ("tasks", 2, 9, "5", expected_value, sent_at)
    ]
    no_headers_df = kafka.from_kafka(
        consumed_df.withColumn("headers", F.slice("headers", 1, 0))
    )
    assert to_sorted_tuples(no_headers_df, "sent_at") == [(datetime(1970, 1, 1),)]


def test_jdbc_read_is_range_partitioned_with_utc_timestamps(spark, database):
    connection = spark._jvm.java.sql.DriverManager.getConnection(database)
    statement = connection.createStatement()
    statement.execute(
        """CREATE TABLE app_product (id INT, name VARCHAR(20), code VARCHAR(20), description VARCHAR(20),
           status VARCHAR(20), created_by INT, created_at TIMESTAMP, updated_at TIMESTAMP, internal VARCHAR(9))"""
    )
    for product_id in range(1, 9):
        values = f"{product_id}, '云柜', 'P{product_id}', NULL, 'active', 1, '2025-06-30 12:00:00.25', NULL, 'x'"
        statement.execute(f"INSERT INTO app_product VALUES ({values})")
    connection.close()

    products_df = JdbcTables(
        spark, database, {"products": "app_product"}, connections=4
    ).read("products")
    assert products_df.dtypes == list(column_types("products").items())
    assert products_df.select(spark_partition_id()).distinct().count() == 4
    created_at = datetime(2025, 6, 30, 12, 0, 0, 250_000)
    assert to_sorted_tuples(products_df, "id", "name", "created_at", "updated_at") == [
        (n, "云柜", created_at, None) for n in range(1, 9)
    ]


def test_export_creates_appends_to_and_overwrites_jdbc_table(spark, database, tmp_path):
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.replace("numbers", spark.range(3))
    for mode, expected_count in (("overwrite", 3), ("append", 6), ("overwrite", 3)):
        export_tables(spark, str(tmp_path), database, ["numbers"], mode)
        assert spark.read.jdbc(database, "numbers").count() == expected_count
    with pytest.raises(ValueError, match="overwrite or append"):
        export_tables(spark, str(tmp_path), database, ["numbers"], "ignore")
