"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from sprintlake.llm.components import connected_components
from sprintlake.llm.documents import KEY, select_keyed_texts, select_one_row_per_key
from sprintlake.llm.hamming_join import find_hamming_links, to_hex
from sprintlake.llm.runtime import make_arrow_udf, finish_step, prepare_python_tasks
from sprintlake.operators.joins import with_counted_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum shingles per batch, so that the per-bit vote counts cannot overflow uint16.
_VOTE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is split on ASCII
    whitespace, and only A to Z are lowercased. Repeated shingles count once per occurrence. A text shorter than
    a shingle is treated as a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a cluster
    of near-duplicates. The component id is its smallest ``doc_id``, and is null only if every member's id is
    null. Texts without words are clustered like any others.
    """
    hashed_docs, fingerprints = _cluster_fingerprints(docs, shingle_words, max_distance)
    components = fingerprints.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        count("*").alias("members"),
    )
    component_lookup = with_counted_lookup(
        fingerprints, finish_step(components), "root", "members", "fingerprint"
    )
    joined = with_counted_lookup(
        hashed_docs, component_lookup, "fingerprint", "copies", "row_hash"
    )
    return joined.select(
        "doc_id",
        to_hex("fingerprint").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicates` cluster, the one with the smallest id."""
    _, fingerprints = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = fingerprints.groupBy("root").agg(F.min("first").alias("first"))
    return select_one_row_per_key(docs, finish_step(representatives.select("first.*")))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows, and the distinct fingerprints with the ``root`` of their component."""
    prepare_python_tasks(docs.sparkSession)
    fingerprint_col = make_arrow_udf(
        partial(_compute_fingerprints, shingle_words), "bigint"
    )(col("text").cast("binary"))
    hashed_docs = finish_step(
        select_keyed_texts(docs).select(
            "doc_id", *KEY, fingerprint_col.alias("fingerprint")
        )
    )
    aggs = (
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.min(struct(*KEY)).alias("first"),
    )
    fingerprints = finish_step(hashed_docs.groupBy("fingerprint").agg(*aggs))
    roots = connected_components(
        find_hamming_links(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return hashed_docs, fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )
