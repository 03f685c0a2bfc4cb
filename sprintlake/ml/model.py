"""The trained model container and shared helpers for training and scoring with Spark ML."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from sprintlake.sources.scratch import checkpoint

SEED = 42
_PROBES = 16
_ROWS_PER_PARTITION = 500_000
_ROWS_PER_CORE = 5_000


@dataclass
class TrainedModel:
    """The result of a training run. With too few examples, ``members`` is empty and ``method`` names the fallback."""

    name: str
    method: str
    samples: int
    # The fitted Spark models: a single model, unless a forest was trained in several parts.
    members: Sequence[Model] = ()
    score: float | None = None
    # Metadata needed for scoring and reporting, such as labels and vocabulary; stored as JSON.
    details: dict = field(default_factory=dict)
    # Feature vectors used to verify that a reloaded model gives the same predictions as the original.
    probes: Sequence[Sequence[float]] = ()
    version: str | None = None

    @property
    def trained(self) -> bool:
        return bool(self.members)

    def probe_answers(self) -> list:
        """Return each member's predictions for the ``probes``, as class probabilities where supported."""
        predictors = (
            getattr(member, "predictProbability", member.predict)
            for member in self.members
        )
        return [
            predict(Vectors.dense(probe))
            for predict in predictors
            for probe in self.probes
        ]


def is_trained(model: TrainedModel | None) -> bool:
    return model is not None and model.trained


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a Spark ML vector. The columns must not contain nulls."""
    return array_to_vector(array(*columns).cast("array<double>"))


def build_training_set(
    examples_df: DataFrame, key_cols: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition and sort the examples by their unique ``key_cols``, drop those columns, and checkpoint the result.

    Tree learners sample by row position, so a deterministic layout makes the fit independent of input partitioning.
    They also run one Spark job per tree level, each of which serializes the input's lineage and has per-partition
    overhead. The checkpoint truncates that lineage, and ``estimated_rows`` is used to avoid over-partitioning.
    """
    spark = examples_df.sparkSession
    usable_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_rows / _ROWS_PER_CORE),
    )
    num_partitions = max(
        2, usable_cores, math.ceil(estimated_rows / _ROWS_PER_PARTITION)
    )
    return checkpoint(
        examples_df.repartition(num_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .drop(*key_cols)
    )


def sample_feature_vectors(train_df: DataFrame) -> list[list[float]]:
    """Collect the first few feature vectors from the output of :func:`build_training_set`."""
    return [
        row.features.toArray().tolist()
        for row in train_df.select("features").take(_PROBES)
    ]


def fit_classifier(
    train_df: DataFrame, num_trees: int, max_depth: int, **params: object
) -> RandomForestClassificationModel:
    """Fit a random forest on the ``features`` and ``label`` columns from :func:`build_training_set`."""
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=SEED, **params
    ).fit(train_df)
    # Copy to drop the training summary: for binary classification it holds the SparkSession, which can't go to tasks.
    return forest.copy()


def with_prediction(df: DataFrame, members: Sequence[Model]) -> DataFrame:
    """Add ``predicted``, the mean prediction of the regressors in ``members`` for each row's ``features``."""
    prediction_cols = [f"answer_{index}" for index in range(len(members))]
    for member, prediction_col in zip(members, prediction_cols):
        df = member.transform(df).withColumnRenamed(
            member.getPredictionCol(), prediction_col
        )
    return df.withColumn(
        "predicted", expr(f"({' + '.join(prediction_cols)}) / {len(prediction_cols)}")
    ).drop(*prediction_cols)
