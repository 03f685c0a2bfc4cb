"""Queries that build feature tables, train models into a new registry and score with the saved models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sprintlake.jobs import training
from sprintlake.ml import duration, features, metrics, risk, sales, severity, tfidf
from sprintlake.ml.registry import ModelRegistry
from sprintlake.plans import SNAPSHOT_DAY
from sprintlake.sources.scratch import scratch_folder
from sprintlake.sources.tables import read_table, read_tables


def _train_into_registry(spark: SparkSession, folder: str, *model_names: str) -> str:
    """Train the named models, save them to a new registry and return its path."""
    registry_path = scratch_folder(spark, "models")
    training.train_models(spark, folder, registry_path, model_names)
    return registry_path


def title_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the severity model's six numeric features from each bug title."""
    return features.title_features(read_table(spark, folder, "bugs"))


def title_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bug title's TF-IDF vector over the 100 most frequent terms."""
    return tfidf.title_tfidf(read_table(spark, folder, "bugs"))


def duration_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for the task duration model."""
    return features.duration_features(read_table(spark, folder, "tasks"))


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for the project risk model."""
    return features.risk_features(
        *read_tables(spark, folder, "projects", "tasks", "bugs")
    )


def sales_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table for the sales models."""
    return features.sales_features(read_table(spark, folder, "deals"))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Save a label mapping, then use it to encode and decode each bug's severity."""
    return training.encode_severity_labels(
        spark, folder, scratch_folder(spark, "store")
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each example to the training or test set."""
    return features.holdout_split(*read_tables(spark, folder, "bugs", "tasks", "deals"))


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the three rule-based predictors as baselines for the models."""
    return metrics.evaluate_rule_baselines(
        *read_tables(spark, folder, "tasks", "deals", "bugs")
    )


def train_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the severity, duration and risk models, and return a training summary for each."""
    history = ModelRegistry(
        spark, _train_into_registry(spark, folder, *training.TRACKER_MODELS)
    ).history()
    return history.select("model", "samples", "trained", "method", "score")


def train_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the severity model, and return its prediction for each example."""
    (model,) = training.train_models(
        spark, folder, scratch_folder(spark, "models"), [severity.NAME]
    )
    return severity.evaluate_examples(read_table(spark, folder, "bugs"), model)


def train_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the duration model, and return its prediction for each example."""
    (model,) = training.train_models(
        spark, folder, scratch_folder(spark, "models"), [duration.NAME]
    )
    return duration.score_examples(read_table(spark, folder, "tasks"), model)


def train_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the risk model, and report its feature importances."""
    history = ModelRegistry(
        spark, _train_into_registry(spark, folder, risk.NAME)
    ).history()
    return risk.feature_importance_report(history).drop("trained_at")


def select_sales_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare four sales regressors on the same train/test split and save the best."""
    history = ModelRegistry(
        spark, _train_into_registry(spark, folder, sales.NAME)
    ).history()
    return sales.candidate_report(history).drop("trained_at")


def model_registry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report registry runs and versions after training the risk and severity models and retraining the risk model."""
    registry_path = scratch_folder(spark, "models")
    for model_name in (risk.NAME, severity.NAME, risk.NAME):
        training.train_models(spark, folder, registry_path, [model_name])
    return training.report_models(spark, registry_path).drop(
        "last_trained_at", "candidates"
    )


def refresh_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train the models, then store and return predictions and advice prompts for all bugs, tasks and projects."""
    registry_path = _train_into_registry(spark, folder, *training.TRACKER_MODELS)
    predictions = training.refresh_predictions(
        spark, folder, registry_path, scratch_folder(spark, "store")
    )
    hours_cols = ("predicted_hours", "range_low", "range_high")
    health_cols = ("health_score", "risk_factors")
    return predictions.select(
        "kind",
        "id",
        "method",
        "prediction",
        "confidence",
        *hours_cols,
        *health_cols,
        "prompt"
    )


def _train_and_predict(
    spark: SparkSession, folder: str, model_name: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    (reloaded_model,) = training.train_models(
        spark, folder, scratch_folder(spark, "models"), [model_name]
    )
    return training.predict_with_fallback(
        spark, folder, model_name, reloaded_model, run_date
    )


def predict_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each bug's severity, confidence and class probabilities using the saved model."""
    return _train_and_predict(spark, folder, severity.NAME)


def predict_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each task's duration in hours, with lower and upper bounds, using the saved model."""
    return _train_and_predict(spark, folder, duration.NAME)


def predict_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each project's risk level using the saved model, and include its rule-based score and risk factors."""
    return _train_and_predict(spark, folder, risk.NAME)


def predict_sales(
    spark: SparkSession, folder: str, run_date: date = SNAPSHOT_DAY
) -> DataFrame:
    """Predict each deal's amount using the current sales model."""
    return _train_and_predict(spark, folder, sales.NAME, run_date)
