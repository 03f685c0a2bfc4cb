"""Document keys and the edge-case rules shared by all corpus operators.

* Only ``doc_id`` and ``text`` are read, unless an operator specifies another column. Other columns may have any
  name: reports omit them, and filters pass them through unchanged.
* A report has one row per input row, so empty input produces empty output.
* Null text is treated as an empty string. Texts are never truncated.
* Rows with the same id and text are duplicates of one document and get identical results.
* Rows that share only the id are different documents. Where order matters, a hash of the text breaks the tie,
  and null ids sort last.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

# Composite key that identifies a document and defines its sort order in the corpus. Neither column is ever null.
KEY = ["doc_order", "row_hash"]
KEY_SCHEMA = "doc_order bigint, row_hash bigint"

_NULL_ID_SORT_KEY = 2**63 - 1


def _key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(_NULL_ID_SORT_KEY)).alias("doc_order"),
        xxhash64(doc_id, text_or_empty()).alias("row_hash"),
    ]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, for operators that read characters."""
    return make_valid_utf8(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``KEY`` columns and a non-null ``text``."""
    return docs.select("doc_id", *_key_columns(), text_or_empty().alias("text"))


def _select_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*_key_columns(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``KEY`` is not in ``excluded_keys``."""
    return (
        _select_keyed_rows(docs).join(excluded_keys, KEY, "left_anti").select("row.*")
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``KEY`` in ``keys``, breaking ties by a hash of the whole row."""
    matched = _select_keyed_rows(docs).join(keys, KEY, "left_semi")
    min_hash_row = min_by("row", xxhash64(col("row").cast("string")))
    return matched.groupBy(*KEY).agg(min_hash_row.alias("row")).select("row.*")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII text uses Spark's much faster ``lower``."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
