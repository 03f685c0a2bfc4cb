import re
from itertools import combinations
from random import Random

import pytest

from sprintlake.llm.license_templates import TEMPLATES
from sprintlake.llm.licenses import STRIDE, Bands, min_jaccard_similarity, scan_licenses
from tests.llm.corpora import (
    at_scale,
    edge_case_documents,
    documents,
    edited,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_tuples


def extract_shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_template_at_every_offset(spark):
    rng = Random(15)
    cases = [
        (name, offset, text)
        for name, text in TEMPLATES
        for offset in range(2 * STRIDE + 1)
    ]
    texts = [
        f"{generate_text(rng, offset)}\n# {text.upper()} {generate_text(rng, offset % 3 * 9)}"
        for _, offset, text in cases
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        name, offset, text = cases[row.doc_id]
        assert list(map(tuple, row.notices)) == [
            (offset, offset + len(re.findall(r"\w+", text)), name, 1.0)
        ]


def test_detects_edited_notices_only_when_containment_meets_threshold(spark):
    rng = Random(16)
    template = max((text for _, text in TEMPLATES), key=len)
    texts = [
        f"{generate_text(rng, n % 11)} {edited(rng, template, n % 7)} {generate_text(rng, 5)}"
        for n in range(200)
    ]
    containments = [
        len(extract_shingles(template) & extract_shingles(text))
        / len(extract_shingles(template))
        for text in texts
    ]
    with at_scale(spark):
        result_df = scan_licenses(documents(spark, enumerate(texts))).select(
            "doc_id", "notices.containment"
        )
        assert_same_rows(
            result_df,
            [
                (doc_id, [score] * (score >= 0.8))
                for doc_id, score in enumerate(containments)
            ],
        )


def test_adjacent_notices_near_misses_and_edge_cases(spark):
    adjacent_notices = "Released under the MIT License.\nAll rights reserved.\nLicensed under CC BY-NC 4.0."
    trailing_notice = (
        generate_text(Random(17), 30_000)
        + " licensed under the GNU General Public License, version 3."
    )
    rows = [
        (1, adjacent_notices),
        (1, adjacent_notices),
        (None, trailing_notice),
        (2, "all rights are reserved under the license of MIT"),
    ]
    result_df = scan_licenses(documents(spark, [*edge_case_documents(), *rows]))
    assert result_df.count() == len(edge_case_documents()) + 4
    assert to_sorted_tuples(
        result_df.filter("size(notices) > 0"), "doc_id", "licenses"
    ) == [
        (None, ["GPL-3.0"]),
        *[(1, ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"])] * 2,
    ]


@pytest.mark.parametrize("size", range(1, 17))
def test_lsh_bands_meet_recall_target_at_worst_case_similarity(size):
    starts = {max(0, min(start, size - STRIDE)) for start in range(0, size, STRIDE)}
    chunks = [set(range(start, min(size, start + STRIDE))) for start in starts]
    worst_similarity = min(
        max(
            len(chunk - missing) / (2 * STRIDE + len(chunk & missing))
            for chunk in chunks
        )
        for missing in map(set, combinations(range(size), size // 5))
    )
    assert (
        Bands.guaranteeing(
            min_jaccard_similarity(size, 0.8), 1e-4, rows=1
        ).collision_probability(worst_similarity)
        >= 1 - 1e-4
    )


def test_empty_input_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("Short", "too short")])
