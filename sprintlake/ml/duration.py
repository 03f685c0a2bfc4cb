"""Predict task duration in hours with gradient-boosted trees.

Trees only split on bin boundaries, and with squared-error loss they only need the count and mean label on
each side of a split. Tasks are therefore pre-aggregated to one weighted row per combination of bins, so that
the hundreds of boosting passes scan a bounded number of rows instead of every task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    when,
)

from sprintlake.ml.features import (
    DURATION_FEATURES,
    duration_features,
    with_duration_features,
    with_split,
)
from sprintlake.ml.metrics import regression_metrics
from sprintlake.ml.model import (
    SEED,
    TrainedModel,
    feature_vector,
    is_trained,
    sample_feature_vectors,
    build_training_set,
    with_prediction,
)
from sprintlake.operators import rules

NAME = "task_duration"
MIN_EXAMPLES = 10
# Quantile bins per feature. The estimate is the most predictive, so even its rare values get their own bins.
BINS = {"estimate": 512, "project_id": 30, "assignee_id": 30}
_BINNED_FEATURES = [
    f"{name}_bin" if name in BINS else name for name in DURATION_FEATURES
]


def _with_bins(rows: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    splits = [[-math.inf, *inner_edges, math.inf] for inner_edges in edges.values()]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(edges),
        outputCols=[f"{name}_bin" for name in edges],
    )
    return bucketizer.transform(rows)


def _with_predicted_hours(rows: DataFrame, model: TrainedModel) -> DataFrame:
    """Add a ``predicted`` column of hours. The input must contain the ``DURATION_FEATURES`` columns."""
    features_df = _with_bins(rows, model.details["edges"]).withColumn(
        "features", feature_vector(_BINNED_FEATURES)
    )
    return with_prediction(features_df, model.members)


def train(
    tasks: DataFrame,
    trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.1,
    bin_counts: Mapping[str, int] = BINS,
) -> TrainedModel:
    """Train on 80% of the timed tasks. The score is the holdout R-squared, and ``details`` has the holdout ``mae``.

    ``bin_counts`` is the number of quantile bins for each feature in ``BINS``. Trees can split on any bin boundary.
    """
    examples_df = with_split(duration_features(tasks), "task_id")
    is_train = col("split") == "train"
    quantile_exprs = [
        percentile_approx(
            when(is_train, col(name)),
            [step / num_bins for step in range(1, num_bins + 1)],
        )
        for name, num_bins in bin_counts.items()
    ]
    num_samples, train_size, *quantiles = examples_df.agg(
        count("*"), count_if(is_train), *quantile_exprs
    ).first()
    if num_samples < MIN_EXAMPLES or not train_size:
        return TrainedModel(NAME, "heuristic", num_samples)

    edges = {
        name: sorted(set(map(float, values)))
        for name, values in zip(bin_counts, quantiles)
    }
    aggregated_df = (
        _with_bins(examples_df.filter(is_train), edges)
        .groupBy(_BINNED_FEATURES)
        .agg(avg("label").alias("label"), count("*").alias("weight"))
        .withColumn("features", feature_vector(_BINNED_FEATURES))
    )
    train_df = build_training_set(
        aggregated_df,
        _BINNED_FEATURES,
        min(train_size, math.prod(map(len, edges.values()))),
    )
    regressor = GBTRegressor(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=max(bin_counts.values()) + 1,
        weightCol="weight",
        seed=SEED,
    )
    members = [regressor.fit(train_df)]
    model = TrainedModel(
        NAME,
        "gradient_boosting",
        num_samples,
        members,
        details={"edges": edges},
        probes=sample_feature_vectors(train_df),
    )
    metrics = regression_metrics(
        _with_predicted_hours(examples_df.filter(~is_train), model)
    ).first()
    model.score, model.details["mae"] = metrics.r2, metrics.mae
    return model


def predict(tasks: DataFrame, model: TrainedModel | None) -> DataFrame:
    """Predict each task's hours, floored at half its estimate, with a range. Use the heuristic if there is no model."""
    if not is_trained(model):
        return rules.duration_heuristic(tasks)
    scored_df = _with_predicted_hours(
        with_duration_features(rules.prepare_task_estimates(tasks)), model
    )
    return rules.build_duration_prediction(
        scored_df, greatest("predicted", col("estimate") / 2), 0.75, model.method
    )


def score_examples(tasks: DataFrame, model: TrainedModel) -> DataFrame:
    """Return each example with its label, train/test split and prediction, for error analysis."""
    examples_df = with_split(duration_features(tasks), "task_id")
    scored_df = (
        _with_predicted_hours(examples_df, model)
        if model.trained
        else examples_df.withColumn("predicted", lit(None))
    )
    return scored_df.select(
        "task_id",
        "label",
        "split",
        col("predicted").cast("double"),
        lit(model.trained).alias("trained"),
        lit(model.details.get("mae")).cast("double").alias("mae"),
        lit(model.score).cast("double").alias("r2"),
    )
