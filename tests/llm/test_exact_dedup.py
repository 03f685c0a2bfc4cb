from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length

from sprintlake.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from sprintlake.llm.fuse_filter import FuseFilter
from tests.llm.corpora import at_scale, edge_case_documents, documents, generate_text
from tests.support import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = Random(6)
    texts = [
        "Hot text",
        "HOT TEXT",
        "É",
        "é",
        "hot text ",
        *(generate_text(rng, 5) for _ in range(60)),
    ]
    return [
        *edge_case_documents(),
        *enumerate(rng.choices(texts, [20, 20, *[1] * 63], k=300)),
    ]


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    results = []
    for text, ids in groups.items():
        max_id = max(set(ids) - {None}, default=None)
        results += [
            (doc_id, max_id, len(ids), doc_id == max_id, sha256(text).hexdigest())
            for doc_id in ids
        ]
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members, non_members = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 100_000),
        [size],
    )
    fuse_filter = FuseFilter.of(np.concatenate([members, members[:5]]))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 0.005
    assert size < 100_000 or 8 * len(fuse_filter.slots) / size < 10


def test_groups_match_brute_force(spark, rows):
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)), reference_exact_dedup(rows)
    )


def test_groups_match_brute_force_with_many_buckets_and_no_broadcast(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("sprintlake.llm.runtime.MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr("sprintlake.llm.exact_dedup.TEXTS_PER_BUCKET", 2)
    with at_scale(spark):
        assert_same_rows(
            find_exact_duplicates(documents(spark, rows), batches=3),
            reference_exact_dedup(rows),
        )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, rows):
    result_df = find_exact_duplicates(
        documents(spark, rows), digest=lambda text: (length(text) % 3).cast("string")
    )
    assert_same_rows(
        result_df.drop("digest"), [row[:4] for row in reference_exact_dedup(rows)]
    )


def test_deduplication_keeps_one_unchanged_row_per_text(spark, rows):
    docs_df = documents(
        spark, [*rows, (7000, "twice"), (7000, "twice"), (7000, "TWICE")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    expected = {
        (row[1], row[4])
        for row in reference_exact_dedup(to_sorted_tuples(docs_df, "doc_id", "text"))
    }
    assert_same_rows(
        [
            (row[0], row[4])
            for row in reference_exact_dedup(
                to_sorted_tuples(deduped_df, "doc_id", "text")
            )
        ],
        expected,
    )


def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path):
    existing_df = documents(spark, [(1, "seen"), (2, "other")])
    Snapshot.seal(existing_df, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        Snapshot.seal(existing_df, str(tmp_path))
    new_df = documents(spark, [(3, "SEEN"), (4, "fresh"), (5, "Fresh")])
    assert to_sorted_tuples(
        drop_exact_duplicates(new_df, [Snapshot(spark, str(tmp_path))], batches=1),
        "doc_id",
    ) == [(5,)]


def test_snapshot_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sprintlake.llm.exact_dedup.TEXTS_PER_BUCKET", 300)
    stored, incoming = (
        Snapshot.seal(
            documents(spark, ((doc_id, f"text {doc_id}") for doc_id in doc_ids)),
            str(tmp_path / name),
        )
        for name, doc_ids in {
            "stored": range(1000),
            "incoming": range(900, 3000),
        }.items()
    )
    positives = set(to_sorted_tuples(stored.screen(incoming.texts)))
    shared_keys = set(to_sorted_tuples(stored.texts, "key")) & set(
        to_sorted_tuples(incoming.texts, "key")
    )
    assert (
        len(shared_keys) == 100
        and shared_keys <= positives
        and len(positives - shared_keys) < 20
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
