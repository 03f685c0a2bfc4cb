"""Small synthetic corpora for tests."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sprintlake.llm.documents import KEY, select_keyed_texts
from sprintlake.session import setting
from tests.support import taking_the_large_paths

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *KEY,
    "row",
    "count",
    "salt",
    "score",
    "found",
    "kept",
    "key",
    "digest",
    "batch",
    "fingerprint",
    "root",
    "line",
    "lines",
    "words",
    "start",
    "anchor",
    "matches",
    "toxic",
    "hidden",
    "token_ids",
    "host",
    "path",
    "with.dot",
)


def vocabulary(syllables: str, length: int = 3) -> list[str]:
    return ["".join(parts) for parts in product(syllables.split(), repeat=length)]


WORDS = vocabulary("ka lo mi nu pe ré so tü")


def generate_text(rng: Random, num_words: int, words: Sequence[str] = WORDS) -> str:
    return " ".join(rng.choices(words, k=num_words))


def edited(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and long texts, duplicate rows and IDs, extreme IDs, and Unicode lowercasing edge cases."""
    rng = Random(5)
    shared_text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "12 + 34 = 46!"),
        (9005, shared_text),
        (9005, shared_text),
        (9006, shared_text.upper()),
        (9006, other_text),
        (None, other_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (-7, "İstanbul STRAßE Ǆ K\u00a0é e\u0301 中文\U0001f600 \x00 end"),
        (2**63 - 1, "one"),
        (9007, "\n".join(generate_text(rng, 50) for _ in range(400))),
        (9008, "x" * 3000),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that expose column name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def deduplicate_and_sort(docs_df: DataFrame) -> list[tuple[int | None, str]]:
    """Collect the distinct documents in key order, replacing null texts with empty strings."""
    return [
        (row.doc_id, row.text)
        for row in select_keyed_texts(docs_df).distinct().orderBy(*KEY).collect()
    ]


@contextmanager
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths on small inputs: many Arrow batches, salted joins and no row broadcasts."""
    with taking_the_large_paths(spark), setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        yield
