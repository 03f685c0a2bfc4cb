import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import col

from sprintlake.llm.runtime import group_by_bucket_id
from tests.support import to_sorted_tuples


def test_assigns_each_bucket_to_its_own_partition(spark):
    def summarize_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "number": group["number"][:1],
                "task": [TaskContext.get().partitionId()],
                "n": [len(group)],
            }
        )

    df = spark.range(60).select((col("id") % 6).cast("int").alias("number"))
    result_df = group_by_bucket_id(df, "number", 6).applyInArrow(
        summarize_group, "number int, task bigint, n bigint"
    )
    assert to_sorted_tuples(result_df) == [
        (bucket_id, bucket_id, 10) for bucket_id in range(6)
    ]
