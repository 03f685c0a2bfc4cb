"""Random forest classifier that predicts a project's risk level from its task and bug counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, lit, size

from sprintlake.ml.features import RISK_FEATURES, risk_features, with_risk_features
from sprintlake.ml.labels import class_index, class_label
from sprintlake.ml.metrics import classification_metrics
from sprintlake.ml.model import (
    TrainedModel,
    feature_vector,
    fit_classifier,
    is_trained,
    sample_feature_vectors,
    build_training_set,
)
from sprintlake.operators.health import with_risk_assessment
from sprintlake.sources.scratch import materialize

NAME = "project_risk"
MIN_TRAINING_SAMPLES = 5


def train(
    projects: DataFrame,
    tasks: DataFrame,
    bugs: DataFrame,
    trees: int = 50,
    max_depth: int = 6,
) -> TrainedModel:
    """Train on all projects that have work items. The score is training accuracy; there is no test set."""
    examples = materialize(risk_features(projects, tasks, bugs))
    label_counts = dict(examples.groupBy("risk_level").count().collect())
    num_samples = sum(label_counts.values())
    labels = sorted(label_counts)
    if num_samples < MIN_TRAINING_SAMPLES or len(labels) < 2:
        details = {"labels": labels, "importances": dict.fromkeys(RISK_FEATURES)}
        return TrainedModel(NAME, "heuristic", num_samples, details=details)
    encoded = examples.select(
        "project_id",
        feature_vector(RISK_FEATURES).alias("features"),
        class_index("risk_level", labels),
    )
    train_df = build_training_set(encoded, ["project_id"], num_samples)
    forest = fit_classifier(train_df, trees, max_depth)
    metrics = classification_metrics(
        forest.transform(train_df).withColumnRenamed("prediction", "predicted")
    ).first()
    details = {
        "labels": labels,
        "importances": dict(
            zip(RISK_FEATURES, forest.featureImportances.toArray().tolist())
        ),
    }
    return TrainedModel(
        NAME,
        "random_forest",
        num_samples,
        [forest],
        metrics.accuracy,
        details,
        sample_feature_vectors(train_df),
    )


def with_predicted_risk(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame, model: TrainedModel | None
) -> DataFrame:
    """Add counts and a rule-based risk assessment to ``projects``. A trained model overrides ``risk_level``."""
    assessed = with_risk_assessment(with_risk_features(projects, tasks, bugs))
    if is_trained(model):
        scored = model.members[0].transform(
            assessed.withColumn("features", feature_vector(RISK_FEATURES))
        )
        assessed = scored.withColumn(
            "risk_level", class_label("prediction", model.details["labels"])
        )
    return assessed.withColumn(
        "method", lit(model.method if is_trained(model) else "heuristic")
    )


def predict(
    projects: DataFrame, tasks: DataFrame, bugs: DataFrame, model: TrainedModel | None
) -> DataFrame:
    """Predict each project's risk level, falling back to rules. Health score and risk factors are always rule-based."""
    return with_predicted_risk(projects, tasks, bugs, model).selectExpr(
        "id AS project_id",
        "name AS project_name",
        "risk_level",
        "health_score",
        "risk_factors",
        "method",
    )


def feature_importance_report(history: DataFrame) -> DataFrame:
    """Return the feature importances of each risk training run in the model registry history."""
    details = from_json(
        "details", "labels ARRAY<STRING>, importances MAP<STRING, DOUBLE>"
    )
    return history.filter(col("model") == NAME).select(
        "trained_at",
        explode(details["importances"]).alias("feature", "importance"),
        "samples",
        size(details["labels"]).alias("classes"),
        "trained",
        col("score").alias("accuracy"),
    )
