import re
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from sprintlake.llm.arrays import to_byte_buffer
from sprintlake.llm.collection_bwt import sort_long_suffixes
from sprintlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    at_scale,
    edge_case_documents,
    documents,
    edited,
    deduplicate_and_sort,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_tuples


def assert_matches_brute_force(docs_df, length: int, **options) -> None:
    seen, expected_by_doc = set(), {}
    for doc_id, text in deduplicate_and_sort(docs_df):
        content = text.encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(content[start : start + length])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        expected_by_doc[doc_id, text] = (
            doc_id,
            len(content),
            [run.span() for run in re.finditer(b"x+", removal_mask)],
            deduped_bytes,
        )
    result_rows = remove_repeated_passages(docs_df, length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(
        actual,
        [
            expected_by_doc[doc_id, text or ""]
            for doc_id, text in to_sorted_tuples(docs_df, "doc_id", "text")
        ],
    )


@pytest.mark.parametrize("seed", range(24))
def test_suffix_order_and_lcp_lengths_match_brute_force(seed, tmp_path, monkeypatch):
    rng = Random(seed)
    length = 300 if seed == 0 else rng.randint(1, 6)
    monkeypatch.setattr(
        "sprintlake.llm.collection_bwt.BLOCK_ROWS",
        1000 if seed == 0 else rng.choice([3, 16, 1000]),
    )
    alphabet = b"\x00\xffab"[: 1 + seed % 4]
    strings = [
        bytes(rng.choices(alphabet, k=length + rng.randint(0, 8)))
        for _ in range(rng.randint(1, 12))
    ]
    result = sort_long_suffixes(
        *to_byte_buffer(pa.array(strings)), length, tmp_path.as_uri()
    )
    all_suffixes = [
        b"",
        *sorted(string[start:] for string in strings for start in range(len(string))),
    ]
    adjacent_pairs = [
        pair for pair in zip(all_suffixes, all_suffixes[1:]) if len(pair[1]) >= length
    ]
    assert [
        strings[idx][start:] for idx, start in zip(result.string, result.start)
    ] == [pair[1] for pair in adjacent_pairs]
    assert result.shared.tolist() == [
        min(length, len(commonprefix(pair))) for pair in adjacent_pairs
    ]
    assert not list(tmp_path.iterdir())


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = Random(11)
    passages = [generate_text(rng, 60) for _ in range(5)]
    texts = [
        f"{generate_text(rng, n % 7)} {edited(rng, rng.choice(passages), n % 3)} {generate_text(rng, 9)}"
        for n in range(80)
    ]
    digits = "".join(map(str, range(1000, 1025)))
    boundary_cases = [
        digits,
        f"<{digits[:99]}>",
        f"[{digits}]",
        digits[:50],
        digits[50:],
        "ab" * 51,
        passages[0] * 2,
    ]
    assert_matches_brute_force(
        documents(spark, [*edge_case_documents(), *enumerate(texts + boundary_cases)]),
        100,
    )


@pytest.mark.parametrize("length", [2, 13])
def test_skewed_anchors_are_sharded_without_losing_matches(spark, length):
    rng = Random(length)
    texts = [
        "".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(60))) for _ in range(120)
    ]
    with at_scale(spark):
        assert_matches_brute_force(
            documents(spark, enumerate(texts)), length, pieces_per_shard=length * 2
        )


def test_row_duplicated_across_batches_does_not_match_itself(spark, monkeypatch):
    monkeypatch.setattr("sprintlake.llm.anchors.RUNS_PER_BUCKET", 30)
    rng = Random(21)
    hot_text = generate_text(rng, 50)
    passage = generate_text(rng, 20)
    other_rows = [
        (doc_id, f"{generate_text(rng, 20)} {passage} {hot_text[: 2 * doc_id]}")
        for doc_id in range(80)
    ]
    with at_scale(spark):
        assert_matches_brute_force(
            documents(spark, [(60, hot_text)] * 40 + other_rows), 100
        )


def test_rejects_zero_passage_length(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        remove_repeated_passages(documents(spark, []), 0)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    assert_matches_brute_force(
        spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")), 100
    )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(documents(spark, rows), 100)
