import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sprintlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from sprintlake.llm.suffix_array import SuffixArray
from tests.llm.corpora import at_scale, edge_case_documents, documents, generate_text
from tests.support import assert_same_rows, to_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.fixture(scope="module")
def items():
    rng = Random(9)
    shared_text = generate_text(rng, 12)
    edge_cases = [
        (30, "Short, item"),
        (30, "same id"),
        (31, None),
        (32, "?!"),
        (None, "nameless item"),
        (33, "la " * 15),
    ]
    return [
        (9, f"{shared_text} {generate_text(rng, 5)}"),
        (10, shared_text),
        *((n, generate_text(rng, 25)) for n in range(5)),
        *edge_cases,
    ]


@pytest.fixture(scope="module")
def rows(items):
    rng = Random(10)
    texts = []
    for _ in range(80):
        excerpts = [
            (rng.choice(items)[1] or "").split()[rng.randrange(3) : rng.randint(8, 26)]
            for _ in range(3)
        ]
        texts.append(
            " ".join(
                f"{generate_text(rng, rng.randrange(3))} {',\n'.join(excerpt)}"
                for excerpt in excerpts
            )
        )
    halves = [
        " ".join(items[1][1].split()[part]) for part in (slice(6), slice(6, None))
    ]
    return [
        *edge_case_documents(),
        *enumerate([*texts, *halves, "SHORT-ITEM", "la " * 40]),
        *[(None, "same id")] * 2,
    ]


def reference_decontamination(rows, items) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.lists(st.integers(-1, 2), min_size=1, max_size=12),
)
def test_suffix_array_sorts_suffixes_and_finds_longest_matches(text, pattern):
    text = [*text, 3]
    index = SuffixArray(np.array(text))
    starts = np.arange(len(pattern))
    assert index.positions.tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    match_lengths = index.longest_matches(
        np.array(pattern), starts, len(pattern) - starts
    )
    for start, low, high in zip(
        starts, *index.occurrences(np.array(pattern), starts, match_lengths)
    ):
        lcp_lengths = [
            len(commonprefix([pattern[start:], text[pos:]])) for pos in range(len(text))
        ]
        assert match_lengths[start] == max(lcp_lengths)
        assert sorted(index.positions[low:high]) == [
            pos for pos, lcp in enumerate(lcp_lengths) if lcp == max(lcp_lengths)
        ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_contamination_matches_brute_force(spark, rows, items, block_bytes):
    with at_scale(spark):
        result_df = find_contamination(
            documents(spark, rows),
            spark.createDataFrame(items, ITEM_SCHEMA),
            block_bytes=block_bytes,
        )
        assert_same_rows(
            result_df.drop("matches"), reference_decontamination(rows, items)
        )


def test_drops_only_contaminated_documents(spark, rows, items):
    clean_rows = [
        row
        for row, result in zip(rows, reference_decontamination(rows, items))
        if not result[2]
    ]
    result_df = drop_contaminated(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert_same_rows(result_df, documents(spark, clean_rows))


def test_reports_match_positions(spark):
    docs_df = documents(spark, [(1, "x b c y"), (3, "b c d"), (2, "z z b c d z a b")])
    benchmark_df = spark.createDataFrame(
        [(7, "a b c d e"), (8, "unheard")], ITEM_SCHEMA
    )
    assert to_sorted_tuples(longest_matches(docs_df, benchmark_df)) == [
        ("7", 3, 1, 2, 2)
    ]
    row = (
        find_contamination(docs_df, benchmark_df, window=2).filter("doc_id = 2").first()
    )
    assert list(map(tuple, row.matches)) == [(2, 5, "7"), (6, 8, "7")]


def test_empty_tables(spark, items):
    assert find_contamination(
        documents(spark, []), spark.createDataFrame(items, ITEM_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert to_sorted_tuples(result_df) == [(1, 2, 0, [], [])]
