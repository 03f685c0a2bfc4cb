from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sprintlake.llm import queries
from sprintlake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import WORDS, edge_case_documents, documents, generate_text
from tests.support import assert_same_rows, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic toxic phrases: a unigram, and a bigram whose words are non-toxic on their own.
TOXIC_PHRASES = ("grobnik", "eat gravel")
NON_TOXIC_WORDS = [*WORDS, *["eat", "gravel"] * 3]


def text_of(rng: Random, phrase: str = "") -> str:
    halves = (
        generate_text(rng, 20, NON_TOXIC_WORDS).replace("eat gravel", "eat no gravel")
        for _ in range(2)
    )
    return f" {phrase or 'and'} ".join(halves)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    rows = [
        (doc_id, text_of(rng, TOXIC_PHRASES[doc_id % 2] if doc_id < 100 else ""))
        for doc_id in range(900)
    ]
    duplicates = [
        (doc_id, "grobnik says quillon a grobnik") for doc_id in range(-30, 0)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(-30, 900)]
    # Add duplicate, conflicting and null labels, plus one for a nonexistent document.
    labels += [(0, 1), (1, 0), (500, None), (None, 1), (123456, 1)]
    return train_toxicity_model(
        documents(spark, rows + duplicates),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_flags_toxic_words_and_phrases_but_not_clean_texts(spark, model):
    rng = Random(4)
    toxic_texts = [text_of(rng, phrase) for phrase in (*TOXIC_PHRASES, "“GROBNIK”—")]
    clean_texts = [
        *(text_of(rng) for _ in range(50)),
        text_of(rng, "gravel eat no"),
        text_of(rng, "says quillon"),
    ]
    scores = dict(
        to_sorted_tuples(
            score_toxicity(
                documents(spark, enumerate(toxic_texts + clean_texts)), model
            ),
            "doc_id",
            "score",
        )
    )
    assert [doc_id for doc_id, score in scores.items() if score >= THRESHOLD] == [
        0,
        1,
        2,
    ]


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    for class_model in (model.toxic, model.ordinary):
        assert len(class_model.backoffs.keys)
        vocab_with_oov = np.append(class_model.words.keys, np.int32(12345))
        for prev_word in (*class_model.backoffs.keys, class_model.words.keys[0]):
            assert class_model.probabilities(
                np.full_like(vocab_with_oov, prev_word), vocab_with_oov
            ).sum() == pytest.approx(1)


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    clean_rows = edge_case_documents()
    docs_df = documents(spark, [*clean_rows, (9005, "you grobnik"), (None, "grobnik")])
    scores = to_sorted_tuples(score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scores) == len(clean_rows) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(9001, 0.0), (9002, 0.0)} <= set(scores)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df, documents(spark, clean_rows))
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(9005, 1), (9007, 1), (9001, 0)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, edge_case_documents())
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert set(to_sorted_tuples(score_toxicity(docs_df, model), "score")) == {(0.0,)}


def test_held_out_f1_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    labeled_scores_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    f1 = (
        2
        * F.sum(col("toxic") * col("predicted"))
        / F.sum(col("toxic") + col("predicted"))
    )
    assert labeled_scores_df.filter("held_out").agg(f1).first()[0] >= 0.93
