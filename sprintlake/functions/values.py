"""Column expressions for counting, mapping and hashing values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    sha2,
    struct,
    to_json,
    try_element_at,
)


def count_status(*statuses: str) -> Column:
    """Return an aggregate that counts the rows whose ``status`` exactly matches one of ``statuses``."""
    return count_if(col("status").isin(*statuses))


def recode(
    value: Column | str, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``value`` in a small static ``mapping``, returning ``default`` for null and unmapped values."""
    map_expr = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_expr, value), lit(default))


def row_digest(*columns: str) -> Column:
    """Hash the columns' exact values with SHA-256. Distinguishes null from empty and is time zone independent."""
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return sha2(to_json(struct(*columns), json_options), 256)
