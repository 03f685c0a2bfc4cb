"""Toxicity scoring with two Kneser-Ney word bigram models, one trained on toxic texts and one on ordinary texts.

Each class backs off from its bigram counts to its continuation counts, and then to continuation counts shared by
both classes. An n-gram keeps a class-specific probability only if it is *discriminative*: significantly more
frequent in toxic texts, and preceded by enough distinct words that duplicates of one text cannot explain it. All
other n-grams, including all rare ones, are smoothed through the shared counts, so their sampling noise cancels out.
Logistic regression converts the per-word log-likelihood ratio into a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    desc,
    expr,
    struct,
    when,
    xxhash64,
)

from sprintlake.llm.arrays import (
    SortedTable,
    offsets_to_slice_ids,
    reduce_slices,
    to_struct_array,
)
from sprintlake.llm.documents import valid_text
from sprintlake.llm.runtime import (
    make_arrow_udf,
    broadcast_if_small,
    finish_step,
    prepare_python_tasks,
)
from sprintlake.llm.words import ASCII_NON_ALPHANUMERICS, hash_words, normalize_letters

THRESHOLD = 0.3
CLASSES = ("toxic", "ordinary")
# Sentinel word hash used as the context of the first word in a text.
_START_TOKEN = 0


@dataclass(frozen=True)
class SmoothingParams:
    """The Kneser-Ney ``discount`` and the thresholds for a discriminative n-gram: toxic odds of at least
    ``min_lift`` times the expected odds, and a G statistic of at least ``min_evidence`` (10.83 means p = 0.001).
    """

    discount: float = 0.75
    min_lift: float = 8.0
    min_evidence: float = 10.83

    def interpolate(
        self,
        count: np.ndarray,
        total: np.ndarray,
        num_types: np.ndarray,
        lower_order_prob: np.ndarray,
    ) -> np.ndarray:
        """Return the smoothed probability of an event in a context with ``total`` events of ``num_types`` types."""
        smoothed_count = (
            np.maximum(count - self.discount, 0)
            + self.discount * num_types * lower_order_prob
        )
        return np.where(
            total > 0, smoothed_count / np.maximum(total, 1), lower_order_prob
        )

    def is_telling(
        self,
        toxic: np.ndarray,
        ordinary: np.ndarray,
        independent_toxic: np.ndarray,
        expected_odds: np.ndarray,
    ) -> np.ndarray:
        """Return whether each n-gram is discriminative.

        ``independent_toxic`` counts the toxic occurrences that are independent evidence, and ``expected_odds``
        are the toxic odds under the null hypothesis.
        """
        expected_ordinary = np.maximum(independent_toxic + ordinary, 1) / (
            1 + expected_odds
        )
        log_ratio = independent_toxic * np.log(
            np.maximum(independent_toxic, 1) / (expected_ordinary * expected_odds)
        )
        log_ratio += ordinary * np.log(np.maximum(ordinary, 1) / expected_ordinary)
        return (toxic >= self.min_lift * expected_odds * ordinary) & (
            2 * log_ratio >= self.min_evidence
        )


@dataclass(frozen=True)
class ClassModel:
    """Backoff language model for one class. All out-of-vocabulary words map to a single ``unknown`` word."""

    words: SortedTable
    unknown: float
    bigrams: SortedTable
    backoffs: SortedTable

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        encoded = pa.array(words).dictionary_encode()
        unigram_probs = self.words.get(encoded.dictionary.to_numpy(), self.unknown)[
            encoded.indices.to_numpy()
        ]
        return self.bigrams.get(
            _bigram_keys(previous, words),
            self.backoffs.get(previous, 1.0) * unigram_probs,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two class models and a logistic regression on their per-word log-likelihood ratio."""

    toxic: ClassModel
    ordinary: ClassModel
    slope: float = 0.0
    intercept: float = -np.inf

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = _hash_tokens(texts)
        previous = _previous_words(words, offsets)
        lengths = np.maximum(np.diff(offsets), 1)
        toxic_ll, ordinary_ll = (
            reduce_slices(np.add, np.log(model.probabilities(previous, words)), offsets)
            / lengths
            for model in (self.toxic, self.ordinary)
        )
        score = _sigmoid(self.slope * (toxic_ll - ordinary_ll) + self.intercept) * (
            np.diff(offsets) > 0
        )
        return to_struct_array(
            score=score,
            toxic_log_likelihood=toxic_ll,
            ordinary_log_likelihood=ordinary_ll,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingParams = SmoothingParams(),
    max_examples: int = 40_000,
    max_entries: int = 250_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash, and their full texts are used. To bound its broadcast
    size, the model keeps only the ``max_entries`` words and ``max_entries`` bigrams with the most evidence.
    Labels that are null or match no document are ignored, and an id with both labels counts as toxic. Unless both
    classes have an example with words, every score is 0.
    """
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    examples = _sample_labelled_examples(docs, labels, max_examples)
    bigrams = finish_step(_count_bigrams(examples))
    words = finish_step(_count_words(bigrams))
    continuation_cols = [f"{name}_before" for name in (*CLASSES, "shared")]
    totals = words.agg(
        *(
            struct(F.sum(name), count_if(col(name) > 0)).alias(name)
            for name in continuation_cols
        )
    ).first()
    if not all(total for total, _ in totals):
        empty_table = SortedTable(np.zeros(0, np.int64), np.zeros(0))
        return ToxicityModel(
            *[ClassModel(empty_table, 1.0, empty_table, empty_table)] * 2
        )
    vocabulary = words.orderBy(
        desc("toxic_before"), desc("shared_before"), "word"
    ).limit(max_entries)
    top_bigrams = (
        bigrams.where("varied > 1")
        .orderBy(desc("varied"), "previous", "word")
        .limit(max_entries)
    )
    tables = (df.toArrow().to_pandas() for df in (vocabulary, top_bigrams))
    model = ToxicityModel(*_build_class_models(*tables, totals.asDict(), smoothing))
    scored = examples.select(
        "doc_id", "toxic", _prediction_column(spark, model).alias("found")
    )
    ratio = F.max(
        col("found.toxic_log_likelihood") - col("found.ordinary_log_likelihood")
    )
    ratios = (
        scored.groupBy("doc_id", "toxic")
        .agg(ratio.alias("ratio"))
        .toArrow()
        .sort_by("doc_id")
    )
    slope, intercept = _fit_logistic(
        ratios["ratio"].to_numpy(), ratios["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and both per-word log-likelihoods; all 0 if it has no words."""
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. No shuffle is required."""
    scored = docs.select(
        struct("*").alias("row"),
        _prediction_column(docs.sparkSession, model).alias("found"),
    )
    return scored.where(col("found.score") < threshold).select("row.*")


def _prediction_column(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_python_tasks(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = (
        "score double, toxic_log_likelihood double, ordinary_log_likelihood double"
    )
    return make_arrow_udf(
        lambda texts: broadcast_model.value.predict(texts), return_type
    )(valid_text())


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(normalize_letters(texts), ASCII_NON_ALPHANUMERICS)
    return hashes.astype(np.int32), offsets


def _previous_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each word's predecessor in the same text, or the start token for the first word."""
    previous = np.insert(words, 0, _START_TOKEN)
    previous[offsets] = _START_TOKEN
    return previous[:-1]


def _bigram_keys(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    return previous.astype(np.int64) << 32 | words.astype(np.uint32)


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label = col("toxic").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("toxic"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = finish_step(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return docs.select("doc_id", valid_text().alias("text")).join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )


def _extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = _hash_tokens(batch["text"])
        previous = _previous_words(words, offsets)
        context_bucket = (_previous_words(previous, offsets) & 63).astype(np.int8)
        is_toxic = batch["toxic"].take(offsets_to_slice_ids(offsets))
        yield pa.record_batch(
            {
                "previous": previous,
                "word": words,
                "lead": context_bucket,
                "is_toxic": is_toxic,
            }
        )


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count bigram occurrences per class.

    ``varied`` is a lower bound, capped at 64, on the number of distinct words preceding the toxic occurrences.
    """
    schema = "previous int, word int, lead tinyint, is_toxic boolean"
    occurrences = examples.select("text", "toxic").mapInArrow(_extract_bigrams, schema)
    return occurrences.groupBy("previous", "word").agg(
        count_if("is_toxic").alias("toxic"),
        count_if(~col("is_toxic")).alias("ordinary"),
        bit_count(bit_or(expr("shiftleft(CAST(is_toxic AS bigint), lead)"))).alias(
            "varied"
        ),
    )


def _count_words(bigrams: DataFrame) -> DataFrame:
    """Count, per word and class, the distinct words ``before`` and ``after`` it and its ``uses`` as a context."""
    unpivoted = bigrams.selectExpr(
        "stack(2, word, true, previous, false) AS (word, is_second)", *CLASSES
    )
    is_second = col("is_second")
    aggs = [count_if("is_second").alias("shared_before")]
    for name in CLASSES:
        aggs.append(count_if(is_second & (col(name) > 0)).alias(f"{name}_before"))
        aggs.append(count_if(~is_second & (col(name) > 0)).alias(f"{name}_after"))
        aggs.append(
            F.sum(when(is_second, 0).otherwise(col(name))).alias(f"{name}_uses")
        )
    return unpivoted.groupBy("word").agg(*aggs)


def _estimate_unigram_probs(
    words: pd.DataFrame, totals: dict, smoothing: SmoothingParams
) -> dict[str, np.ndarray]:
    """Estimate unigram probabilities for each class.

    The probability mass not taken by discriminative words is distributed according to the shared counts.
    """
    total, num_types = totals["shared_before"]
    # The lowest-order distribution is uniform over the observed words, the start token and the unknown word.
    shared_probs = smoothing.interpolate(
        words["shared_before"].to_numpy(), total, num_types, 1 / (num_types + 2)
    )
    toxic, ordinary = (words[f"{name}_before"].to_numpy() for name in CLASSES)
    is_discriminative = smoothing.is_telling(
        toxic, ordinary, toxic, totals["toxic_before"][0] / totals["ordinary_before"][0]
    )
    probs_by_class = {}
    for name, counts in zip(CLASSES, (toxic, ordinary)):
        class_probs = smoothing.interpolate(
            counts, *totals[f"{name}_before"], shared_probs
        )
        probs_by_class[name] = np.where(
            is_discriminative,
            class_probs,
            shared_probs
            * (1 - class_probs[is_discriminative].sum())
            / (1 - shared_probs[is_discriminative].sum()),
        )
    return probs_by_class


def _build_class_models(
    words: pd.DataFrame, bigrams: pd.DataFrame, totals: dict, smoothing: SmoothingParams
) -> list[ClassModel]:
    """Build one model per class. A bigram is discriminative only if it is more toxic than its two words predict."""
    words = words.assign(**_estimate_unigram_probs(words, totals, smoothing)).set_index(
        "word"
    )
    contexts = words.filter(regex="_(uses|after)$").query(
        "toxic_uses > 0 and ordinary_uses > 0"
    )
    pairs = bigrams.join(contexts, "previous", "inner").join(
        words[list(CLASSES)], "word", "inner", rsuffix="_alone"
    )
    expected_odds = (pairs.toxic_uses * pairs.toxic_alone) / (
        pairs.ordinary_uses * pairs.ordinary_alone
    )
    pairs = pairs[
        smoothing.is_telling(pairs.toxic, pairs.ordinary, pairs.varied, expected_odds)
    ]
    keys = _bigram_keys(pairs["previous"].to_numpy(), pairs["word"].to_numpy())
    context_words, context_ids = np.unique(pairs["previous"], return_inverse=True)
    models = []
    for name in CLASSES:
        count, context_total, num_types, unigram_probs = (
            pairs[name + suffix].to_numpy()
            for suffix in ("", "_uses", "_after", "_alone")
        )
        bigram_probs = smoothing.interpolate(
            count, context_total, num_types, unigram_probs
        )
        backoffs = SortedTable(
            context_words,
            (1 - np.bincount(context_ids, bigram_probs))
            / (1 - np.bincount(context_ids, unigram_probs)),
        )
        unigrams = SortedTable.of(words.index.to_numpy(), words[name].to_numpy())
        models.append(
            ClassModel(
                unigrams,
                1 - words[name].sum(),
                SortedTable.of(keys, bigram_probs),
                backoffs,
            )
        )
    return models


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A small ridge penalty keeps them finite for separable classes."""
    scale, ridge = ratios.std() or 1.0, 0.1
    features = np.column_stack([ratios / scale, np.ones(len(ratios))])
    weights = np.zeros(2)
    for _ in range(100):
        score = _sigmoid(features @ weights)
        hessian = features.T * (score * (1 - score)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - score) - ridge * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0] / scale), float(weights[1])
