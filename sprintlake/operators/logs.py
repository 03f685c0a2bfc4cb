"""Extract the tail of each user's build logs and assign a log level to each line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, posexplode, split, substring, when

from sprintlake.operators.ordering import last_rows_per_group

MAX_DISPLAY_CHARS = 300


def classify_log_lines(activities: DataFrame, lines: int = 80) -> DataFrame:
    """Return the last ``lines`` non-empty build log lines per user, classified as err, warn or ok.

    The level is derived from the full line; ``msg`` is truncated to the log viewer's display limit.
    """
    log_lines = (
        activities.filter(col("action") == "built")
        .select(
            "id", "user_id", posexplode(split("detail", "\n")).alias("index", "line")
        )
        .filter(col("line") != "")
    )
    line_lower = lower("line")
    level = (
        when(line_lower.contains("error"), "err")
        .when(line_lower.contains("warn"), "warn")
        .otherwise("ok")
    )
    return last_rows_per_group(log_lines, "user_id", ["id", "index"], lines).select(
        col("id").alias("activity_id"),
        (col("index") + 1).alias("line_no"),
        "user_id",
        level.alias("level"),
        substring("line", 1, MAX_DISPLAY_CHARS).alias("msg"),
    )
