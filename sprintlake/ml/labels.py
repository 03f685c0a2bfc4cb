"""Encode class labels as indices for a classifier, and decode its predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from sprintlake.operators.joins import with_lookups
from sprintlake.operators.ordering import number_rows


def class_index(label_col: str, classes: Sequence[str]) -> Column:
    """Return a classifier's ``label`` column: the index of each ``label_col`` value in a short list of ``classes``."""
    # Declaring the class count saves a pass over the data and allows training on a sample with only one class.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(classes))}}
    return (
        (array_position(lit(list(classes)), col(label_col)) - 1)
        .cast("double")
        .alias("label", metadata=metadata)
    )


def class_label(index_col: str, classes: Sequence[str]) -> Column:
    """Map a class index back to its label; the inverse of :func:`class_index`."""
    return lit(list(classes))[col(index_col).cast("int")]


def build_label_mapping(df: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct non-null ``label_col`` values as ``label``, with a 0-based ``label_index`` in sorted order.

    The mapping is a DataFrame rather than a list because a free-text column has unbounded cardinality.
    """
    labels_df = df.select(col(label_col).alias("label")).dropna().distinct()
    return number_rows(labels_df, ["label"]).selectExpr(
        "label", "CAST(position - 1 AS INT) AS label_index"
    )


def encode_labels(
    df: DataFrame, label_col: str, mapping_df: DataFrame, row_id: str = "id"
) -> DataFrame:
    """Add the ``label_index`` for ``label_col``. Values missing from the mapping get null."""
    return with_lookups(
        df, {label_col: mapping_df.withColumnRenamed("label", label_col)}, row_id
    )


def decode_labels(
    df: DataFrame, mapping_df: DataFrame, row_id: str = "id"
) -> DataFrame:
    """Add the ``decoded_label`` for each row's ``label_index``."""
    return with_lookups(
        df,
        {"label_index": mapping_df.withColumnRenamed("label", "decoded_label")},
        row_id,
    )
