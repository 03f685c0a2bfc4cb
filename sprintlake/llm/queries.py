"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Where a query can be expressed in SQL, the
``.sql`` file of the same name provides an independent reference implementation in DuckDB's dialect.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from sprintlake.llm import (
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    simhash,
    toxicity,
)
from sprintlake.llm.runtime import create_literal_df
from sprintlake.llm.substring_dedup import remove_repeated_passages
from sprintlake.llm.tokenization import encode_documents
from sprintlake.llm.url_filter import ALLOW, BLOCK, classify_urls

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_query_sql(query_name: str) -> str:
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")


def default_piece_model_path() -> str:
    """Return the path of the production SentencePiece model under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a model path, or set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _in_test_fold() -> Column:
    """Flag the 25% of ids held out from training to measure accuracy. Null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _held_out_column() -> Column:
    return coalesce(_in_test_fold(), lit(False)).alias("held_out")


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``docs`` that have labels in ``data_dir``, excluding the test fold."""
    return toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_in_test_fold())
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier 100-byte passages, and a digest of the remaining text."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document whose Jaccard similarity to an earlier line is at least 0.8."""
    return line_dedup.remove_similar_lines(read_corpus_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster, linking at Hamming distance 2 or less."""
    return simhash.find_near_duplicates(read_corpus_table(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    docs = read_corpus_table(spark, data_dir)
    return toxicity.score_toxicity(
        docs, build_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        _held_out_column(),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows or blocks each page, and the matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id retained for that group."""
    result = exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))
    return result.withColumnRenamed("digest", "text_sha256")


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, validated against the SentencePiece library and by round-trip decoding."""
    return encode_documents(
        read_corpus_table(spark, data_dir), model_path or default_piece_model_path()
    )
