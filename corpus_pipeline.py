"""Prepare an LLM training corpus: toxicity filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages but the last
only filter rows, preserving any extra columns. Null text is treated as empty: it is neither toxic nor
contaminated, one such document survives deduplication, and it produces no tokens. Duplicate rows and rows with
a null id are deduplicated like any others. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from sprintlake.llm.decontamination import drop_contaminated
from sprintlake.llm.exact_dedup import drop_exact_duplicates
from sprintlake.llm.queries import (
    default_piece_model_path,
    read_corpus_table,
    build_toxicity_model,
)
from sprintlake.llm.runtime import materialize_final_step
from sprintlake.llm.simhash import drop_near_duplicates
from sprintlake.llm.tokenization import encode_documents
from sprintlake.llm.toxicity import drop_toxic
from sprintlake.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``docs`` and drop every document it flags."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, verifying the token ids against SentencePiece and with a round-trip decode."""
    return encode_documents(docs, default_piece_model_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and released once the next is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_final_step(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the Parquet folder of documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.source).write.parquet(
        arguments.output
    )
