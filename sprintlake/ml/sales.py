"""Deal amount prediction using the best of four candidate regressors."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    stddev_pop,
    when,
)

from sprintlake.functions.numbers import round_half_away
from sprintlake.ml.boosting import MAX_BOOSTING_DEPTH, BoostingLearner
from sprintlake.ml.features import (
    SALES_FEATURES,
    sales_features,
    with_sales_features,
    with_split,
)
from sprintlake.ml.forest import MAX_DEPTH, ForestLearner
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
from sprintlake.operators.rules import sales_rule_estimate
from sprintlake.session import run_in_parallel

NAME = "sales"
MIN_TRAINING_SAMPLES = 20
CANDIDATES = ("linear", "ridge", "random_forest", "gradient_boosting")
RIDGE_PENALTY = 1.0
BOOSTING_LEARNING_RATE = 0.1
CONFIDENCE = 0.85
# Memory budget for the statistics of nodes split in the same pass. A larger budget means fewer passes over the data.
_SPLIT_MEMORY_MB = 256
# Training set size at which the custom learners replace Spark ML's. At this scale, the forest has too many nodes to
# aggregate per-node statistics across all partitions, and boosting has too many examples to keep objects for each.
MANY_DEALS = 50_000

Learner = Estimator | ForestLearner | BoostingLearner


def ridge(penalty: float, size: int, label_stddev: float) -> LinearRegression:
    """Build a ridge regressor that applies an L2 ``penalty`` to the unstandardized coefficients.

    Spark averages the loss over the rows and divides the penalty by the label's standard deviation, so ``regParam``
    is rescaled to cancel both.
    """
    return LinearRegression(
        regParam=penalty * label_stddev / size, standardization=False, solver="normal"
    )


def _build_forest_learners(
    trees: int, max_depth: int, num_parts: int, size: int
) -> list[Learner]:
    if trees % num_parts:
        raise ValueError(f"{trees} trees cannot be grown in {num_parts} equal parts")
    if size >= MANY_DEALS and num_parts == 1 and max_depth <= MAX_DEPTH:
        return [ForestLearner(trees, max_depth, SEED)]
    make_learner = partial(
        RandomForestRegressor,
        numTrees=trees // num_parts,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        maxMemoryInMB=_SPLIT_MEMORY_MB // num_parts,
    )
    # Spark seeds each partition with seed + partition index, so space the sub-forest seeds far apart to avoid overlap.
    return [make_learner(seed=SEED + (part << 24)) for part in range(num_parts)]


def _build_boosting_learner(trees: int, max_depth: int, size: int) -> Learner:
    if size >= MANY_DEALS and 1 <= max_depth <= MAX_BOOSTING_DEPTH:
        return BoostingLearner(trees, max_depth, BOOSTING_LEARNING_RATE, SEED)
    return GBTRegressor(
        maxIter=trees, maxDepth=max_depth, stepSize=BOOSTING_LEARNING_RATE, seed=SEED
    )


def _evaluate_candidate(
    learners: Sequence[Learner], train_df: DataFrame, test_df: DataFrame
) -> tuple[list[Model], dict]:
    models = run_in_parallel(
        train_df.sparkSession, [partial(learner.fit, train_df) for learner in learners]
    )
    return (
        models,
        regression_metrics(with_prediction(test_df, models))
        .drop("samples")
        .first()
        .asDict(),
    )


def train(
    deals: DataFrame,
    trees: int = 100,
    forest_depth: int = 15,
    boosting_depth: int = 5,
    forest_parts: int = 1,
) -> TrainedModel:
    """Train all ``CANDIDATES`` on the same 80/20 split and return the one with the best test R-squared.

    Ties go to the earlier candidate, and ``details`` holds the metrics of all four. Candidates are fitted sequentially
    from one checkpoint, so only one caches the data at a time. ``forest_parts`` splits the forest into sub-forests
    trained in parallel with separate seeds. This is faster on small datasets, but each sub-forest caches the data.
    """
    examples = with_split(sales_features(deals), "deal_id").select(
        "deal_id", "label", "split", feature_vector(SALES_FEATURES).alias("features")
    )
    is_train = col("split") == "train"
    stddev_expr = stddev_pop(when(is_train, col("label")))
    num_samples, train_size, label_stddev = examples.agg(
        count("*"), count_if(is_train), stddev_expr
    ).first()
    if num_samples < MIN_TRAINING_SAMPLES or not train_size:
        return TrainedModel(
            NAME,
            "rule_based_fallback",
            num_samples,
            details={"candidates": dict.fromkeys(CANDIDATES)},
        )

    candidate_learners = (
        [LinearRegression(solver="normal")],
        [ridge(RIDGE_PENALTY, train_size, label_stddev)],
        _build_forest_learners(trees, forest_depth, forest_parts, train_size),
        [_build_boosting_learner(trees, boosting_depth, train_size)],
    )
    train_df = build_training_set(
        examples.filter(is_train).drop("split"), ["deal_id"], train_size
    )
    test_df = examples.filter(~is_train)
    results = {
        name: _evaluate_candidate(learners, train_df, test_df)
        for name, learners in zip(CANDIDATES, candidate_learners)
    }
    test_metrics = {name: metrics for name, (_, metrics) in results.items()}
    best = max(
        CANDIDATES,
        key=lambda name: (
            -math.inf if test_metrics[name]["r2"] is None else test_metrics[name]["r2"]
        ),
    )
    models, metrics = results[best]
    return TrainedModel(
        NAME,
        best,
        num_samples,
        models,
        metrics["r2"],
        {"candidates": test_metrics},
        sample_feature_vectors(train_df),
    )


def predict(deals: DataFrame, model: TrainedModel | None, run_date: date) -> DataFrame:
    """Predict each deal's amount, falling back to rules if untrained. A null ``sold_on`` defaults to ``run_date``."""
    if not is_trained(model):
        return sales_rule_estimate(deals, run_date)
    features_df = with_sales_features(deals, coalesce("sold_on", lit(run_date)))
    return with_prediction(
        features_df.withColumn("features", feature_vector(SALES_FEATURES)),
        model.members,
    ).select(
        "deal_id",
        round_half_away(col("predicted"), 2).alias("predicted_amount"),
        lit(CONFIDENCE).alias("confidence"),
        lit(model.version or "unregistered").alias("model_version"),
        lit("ml_model").alias("method"),
    )


def candidate_report(history: DataFrame) -> DataFrame:
    """Return each candidate's metrics for every sales training run in the model registry history."""
    details = from_json(
        "details",
        "candidates MAP<STRING, STRUCT<r2: DOUBLE, mae: DOUBLE, rmse: DOUBLE>>",
    )
    runs = history.filter(col("model") == NAME)
    return runs.select(
        "*", explode(details["candidates"]).alias("candidate", "measured")
    ).select(
        "trained_at",
        col("candidate").alias("model"),
        "samples",
        "trained",
        round_half_away(col("measured.r2"), 4).alias("r2"),
        round_half_away(col("measured.mae"), 2).alias("mae"),
        round_half_away(col("measured.rmse"), 2).alias("rmse"),
        (col("candidate") == col("method")).alias("is_best"),
    )
