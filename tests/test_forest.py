"""Tests that the random forest for large training sets matches Spark ML's trees given the same bootstrap samples."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from sprintlake.ml import forest, sales
from sprintlake.ml.forest import ForestLearner
from sprintlake.ml.model import (
    SEED,
    TrainedModel,
    feature_vector,
    sample_feature_vectors,
)
from sprintlake.ml.registry import ModelRegistry
from tests.support import frame

DEALS = [
    {"deal_id": n, "quantity": float(n % 9), "unit_price": float(n % 5)}
    for n in range(600)
]


@pytest.fixture(scope="module")
def examples(spark):
    """Return a single-block training set in which a third of the rows have identical features.

    The ``drawn`` column holds the bootstrap weights of the first tree.
    """
    rng, num_rows = np.random.default_rng(1), 1500
    pdf = pd.DataFrame(
        {
            "a": rng.integers(9, size=num_rows),
            "b": rng.lognormal(size=num_rows),
            "c": rng.random(num_rows),
        }
    )
    pdf[::3] = 1
    pdf["label"] = pdf.a * pdf.b + rng.normal(size=num_rows)
    pdf["drawn"] = np.random.default_rng((SEED, 0, 0, 0)).poisson(1, num_rows)
    return (
        spark.createDataFrame(pdf)
        .withColumn("features", feature_vector(["a", "b", "c"]))
        .coalesce(1)
        .checkpoint()
    )


def answers(model, df) -> list[float]:
    return [row.prediction for row in model.transform(df).collect()]


def test_single_tree_matches_spark_ml_on_same_bootstrap_sample(examples):
    discretized_df = examples.selectExpr(
        "a", "least(round(4 * b), 20) AS b", "round(c, 1) AS c", "label", "drawn"
    )
    train_df = discretized_df.withColumn("features", feature_vector(["a", "b", "c"]))
    model = ForestLearner(1, 7, SEED).fit(train_df)
    reference_model = DecisionTreeRegressor(maxDepth=7, weightCol="drawn").fit(train_df)
    assert answers(model, train_df.where("drawn > 0")) == pytest.approx(
        answers(reference_model, train_df.where("drawn > 0"))
    )


def test_predictions_are_independent_of_task_and_shuffle_size_limits(
    examples, monkeypatch
):
    default_model = ForestLearner(3, 6, SEED).fit(examples)
    monkeypatch.setattr(forest, "_SHUFFLED_DRAWS", 3000)
    small_batch_model = ForestLearner(3, 6, SEED, task_examples=100).fit(examples)
    assert answers(small_batch_model, examples) == pytest.approx(
        answers(default_model, examples)
    )


def test_predictions_are_unchanged_after_save_and_load(spark, examples, tmp_path):
    model = ForestLearner(3, 15, SEED).fit(examples)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(
        TrainedModel(
            sales.NAME,
            "random_forest",
            1500,
            [model],
            probes=sample_feature_vectors(examples),
        )
    )
    assert answers(registry.load(sales.NAME).members[0], examples) == answers(
        model, examples
    )


def test_large_input_trains_full_depth_forest_without_per_node_statistics(
    spark, monkeypatch
):
    learners, original_fit = [], ForestLearner.fit
    monkeypatch.setattr(sales, "MANY_DEALS", 100)
    monkeypatch.setattr(
        ForestLearner,
        "fit",
        lambda self, df: learners.append(self) or original_fit(self, df),
    )
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("statistics were gathered per node"),
    )
    model = sales.train(frame(spark, "deals", DEALS), trees=2)
    assert learners == [ForestLearner(2, 15, 42)] and (model.method, model.score) == (
        "random_forest",
        pytest.approx(1),
    )


def test_large_input_is_scored_with_registered_forest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "MANY_DEALS", 100)
    deals_df = frame(spark, "deals", DEALS)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.register(sales.train(deals_df, trees=2))
    model = registry.load(sales.NAME)
    assert isinstance(model.members[0], forest.Forest)
    predictions = sales.predict(deals_df, model, date(2025, 6, 30)).collect()
    assert {row.deal_id: row.predicted_amount for row in predictions} == {
        n: (n % 9) * (n % 5) for n in range(600)
    }
