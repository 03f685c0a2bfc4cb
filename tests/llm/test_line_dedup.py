from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sprintlake.llm import line_dedup
from sprintlake.llm.line_dedup import remove_similar_lines
from sprintlake.llm.runtime import prepare_python_tasks
from sprintlake.llm.words import WHITESPACE, hash_words
from tests.llm.corpora import (
    WORDS,
    at_scale,
    edge_case_documents,
    documents,
    edited,
    deduplicate_and_sort,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_tuples


def assert_matches_brute_force(docs_df, threshold: str) -> None:
    seen = set()
    expected_by_doc = {}
    min_jaccard = Fraction(threshold)
    for doc_id, text in deduplicate_and_sort(docs_df):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            tokens = frozenset(line.encode().lower().split())
            if tokens and any(
                len(tokens & other) >= min_jaccard * len(tokens | other)
                for other in seen
            ):
                removed.append(line_no)
            seen.add(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected_by_doc[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            removed,
            deduped_text,
        )
    expected = [
        expected_by_doc[doc_id, text or ""]
        for doc_id, text in to_sorted_tuples(docs_df, "doc_id", "text")
    ]
    assert_same_rows(remove_similar_lines(docs_df, float(threshold)), expected)


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_near_duplicates_and_edge_cases_match_brute_force(spark, threshold):
    rng = Random(12)
    lines = [generate_text(rng, size) for size in (1, 3, 5, 9, 10, 20, 40, 400)]
    texts = [
        "\n".join(edited(rng, rng.choice(lines), rng.randrange(4)) for _ in range(4))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        documents(spark, [*edge_case_documents(), *enumerate(texts)]), threshold
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs_df = documents(
        spark,
        [(2, "D c B a\r\n\n \na b c d e f g\na b c d e f"), (1, "a b c d e\n\na b c")],
    )
    assert to_sorted_tuples(remove_similar_lines(docs_df), "removed_lines", "text") == [
        ([], "a b c d e\n\na b c"),
        ([0, 4], "\n \na b c d e f g"),
    ]


def test_finds_all_matches_with_skewed_tokens_and_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 20)
    monkeypatch.setattr(line_dedup, "FIRST_CANDIDATES", 1)
    monkeypatch.setattr(line_dedup, "CANDIDATE_GROWTH", 6)
    monkeypatch.setattr("sprintlake.llm.runtime.MOST_BROADCAST_ROWS", 0)
    rng = Random(13)
    short_lines = [
        generate_text(rng, rng.randint(4, 14), WORDS[:14]) for _ in range(300)
    ]
    # Token sets this large saturate the bitmaps, so many candidates are only rejected during verification.
    long_lines = [" ".join(rng.sample(WORDS, 445)) for _ in range(60)]
    with at_scale(spark):
        assert_matches_brute_force(
            documents(spark, enumerate(short_lines + long_lines)), "0.8"
        )


def test_token_frequencies_are_correct_with_partial_aggregation(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TASKS_PER_SUBTOTAL", 2)
    prepare_python_tasks(spark)
    texts = [generate_text(Random(seed), 200) for seed in range(30)]
    hashes, _ = hash_words(pa.array(texts), WHITESPACE)
    expected = np.bincount(
        line_dedup._hash_to_slots(hashes), minlength=line_dedup.FREQUENCY_SLOTS
    )
    assert np.array_equal(
        line_dedup._count_token_frequencies(documents(spark, enumerate(texts))),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_input_without_tokens(spark, rows):
    assert_matches_brute_force(documents(spark, rows), "1")


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), 0)
