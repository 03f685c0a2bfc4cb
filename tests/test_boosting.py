"""Tests that block-based gradient boosting for large training sets matches Spark ML's GBTRegressor."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from sprintlake.ml import boosting, sales
from sprintlake.ml.boosting import BoostedTrees, BoostingLearner
from sprintlake.ml.model import SEED, feature_vector, build_training_set
from sprintlake.ml.registry import ModelRegistry
from tests.support import frame, to_sorted_tuples


def make_training_data(spark, num_rows: int):
    """Build a training set with low-cardinality, high-cardinality, sparse mixed-sign and constant features."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "a": rng.integers(1, 9, num_rows),
            "b": rng.lognormal(size=num_rows),
            "d": 3.0,
        }
    )
    pdf["c"] = rng.normal(size=num_rows) * rng.integers(2, size=num_rows)
    pdf["label"] = pdf.a * pdf.b - 5 * pdf.c + rng.normal(size=num_rows)
    features_df = spark.createDataFrame(pdf).withColumn(
        "features", feature_vector(["a", "b", "c", "d"])
    )
    return build_training_set(features_df, ["id"], num_rows)


def answers(model, df) -> list[float]:
    return [
        row.prediction for row in model.transform(df).select("prediction").collect()
    ]


@pytest.mark.parametrize("size", [1_500, 12_000, 30_000])
def test_predictions_match_spark_ml_with_and_without_bin_sampling(spark, size):
    train_df = make_training_data(spark, size)
    model = BoostingLearner(3, 5, 0.1, SEED).fit(train_df)
    reference_model = GBTRegressor(maxIter=3, maxDepth=5, stepSize=0.1, seed=SEED).fit(
        train_df
    )
    assert answers(model, train_df) == pytest.approx(
        answers(reference_model, train_df), rel=1e-9
    )


def test_checkpointing_and_multistage_aggregation_preserve_predictions_and_clean_up(
    spark, monkeypatch
):
    train_df = make_training_data(spark, 1_500).repartition(9).checkpoint()
    sc = spark.sparkContext
    expected = answers(
        GBTRegressor(maxIter=3, maxDepth=2, stepSize=0.1, seed=SEED).fit(train_df),
        train_df,
    )
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting, "_MOST_COLLECTED", 1)

    def get_persisted_rdds_and_checkpoints() -> set:
        return {
            *sc._jsc.getPersistentRDDs(),
            *Path(urlparse(sc.getCheckpointDir()).path).glob("rdd-*"),
        }

    persisted_before = get_persisted_rdds_and_checkpoints()
    assert answers(
        BoostingLearner(3, 2, 0.1, SEED).fit(train_df), train_df
    ) == pytest.approx(expected, rel=1e-9)
    assert get_persisted_rdds_and_checkpoints() <= persisted_before


def test_large_input_uses_block_boosting_and_matches_spark_ml_after_reload(
    spark, tmp_path, monkeypatch
):
    deal_rows = [
        {"deal_id": n, "quantity": float(n % 9), "unit_price": float(n % 5)}
        for n in range(600)
    ]
    deals_df = frame(spark, "deals", deal_rows)
    registry = ModelRegistry(spark, str(tmp_path))
    today = date(2025, 6, 30)

    def predict_amounts(model) -> dict[int, float]:
        return dict(
            to_sorted_tuples(
                sales.predict(deals_df, model, today), "deal_id", "predicted_amount"
            )
        )

    reference_model = sales.train(deals_df, trees=2, forest_depth=1)
    monkeypatch.setattr(sales, "MANY_DEALS", 100)
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("objects were cached for every deal"),
    )
    registry.register(sales.train(deals_df, trees=2, forest_depth=1))
    model = registry.load(sales.NAME)
    assert (model.method, type(model.members[0])) == ("gradient_boosting", BoostedTrees)
    assert model.score == pytest.approx(reference_model.score) and predict_amounts(
        model
    ) == predict_amounts(reference_model)
