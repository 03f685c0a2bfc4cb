import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64

from sprintlake.llm.components import connected_components
from sprintlake.llm.hamming_join import find_hamming_links
from sprintlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tests.llm.corpora import (
    at_scale,
    edge_case_documents,
    documents,
    edited,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return groups


def find_pairs_within_distance(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(7)
    originals = [generate_text(rng, 300) for _ in range(8)]
    return [
        *edge_case_documents(),
        *enumerate(edited(rng, rng.choice(originals), n % 3) for n in range(150)),
    ]


def reference_simhash_dedup(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fps = {fp for _, fp in fingerprints}
    groups = groups_of(distinct_fps, find_pairs_within_distance(distinct_fps, 2))
    assert any(len(group) > 2 for group in groups.values())
    members = {
        fp: [doc_id for doc_id, doc_fp in fingerprints if doc_fp in group]
        for fp, group in groups.items()
    }
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(set(members[fp]) - {None}, default=None),
            len(members[fp]),
        )
        for doc_id, fp in fingerprints
    ]


def test_groups_match_brute_force(spark, rows):
    with at_scale(spark):
        assert_same_rows(
            find_near_duplicates(documents(spark, rows)), reference_simhash_dedup(rows)
        )


def test_deduplication_keeps_first_row_of_each_group(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {
        (doc_id, fp_hex)
        for doc_id, fp_hex, component, _ in reference_simhash_dedup(rows)
        if doc_id == component
    }
    assert_same_rows(
        [
            (row.doc_id, f"{reference_fingerprint(row.text):016x}")
            for row in deduped_df.collect()
        ],
        expected,
    )


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"echo " * 200_000) == fingerprint(b"echo echo echo")


@pytest.mark.parametrize(("distance", "subtree_size"), [(0, 1000), (2, 30), (5, 1000)])
def test_trie_join_yields_same_components_as_all_pairs_comparison(
    spark, distance, subtree_size
):
    rng = Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for i in range(600):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample([*range(48, 64), 0, 1, 30], 2 + i % 2))
        )
    signed_values = sorted({value - (value >> 63 << 64) for value in values})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = to_sorted_tuples(
        find_hamming_links(fingerprints_df, distance, subtree_size)
    )
    assert groups_of(signed_values, edges) == groups_of(
        signed_values, find_pairs_within_distance(signed_values, distance)
    )


def test_connected_components_of_shuffled_chain_and_large_star_graph(spark):
    chain = Random(8).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (2000, 2000),
        (600, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in (*range(501, 800), 900)),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "one bigint, other bigint")),
        expected,
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
