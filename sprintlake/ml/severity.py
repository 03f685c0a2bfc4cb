"""Random forest classifier that predicts a bug's severity from the TF-IDF vector of its title."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from sprintlake.functions.numbers import round_half_away
from sprintlake.ml import tfidf
from sprintlake.ml.features import severity_examples, with_split
from sprintlake.ml.labels import class_index, class_label
from sprintlake.ml.metrics import classification_metrics
from sprintlake.ml.model import (
    TrainedModel,
    fit_classifier,
    is_trained,
    sample_feature_vectors,
    build_training_set,
)
from sprintlake.operators.joins import with_lookups
from sprintlake.operators.rules import SEVERITY_RULES, with_keyword_severity
from sprintlake.sources.scratch import materialize
from sprintlake.vocabulary import SEVERITIES

NAME = "bug_severity"
LEAST_EXAMPLES = 10
PROBABILITY_COLUMNS = tuple(f"p_{label}" for label in SEVERITIES)


def _classify(patterns: DataFrame, model: TrainedModel) -> DataFrame:
    """Add the ``predicted`` label and the class probability array ``chances`` to rows with a ``pattern``."""
    scored = model.members[0].transform(
        tfidf.with_tfidf_vector(patterns, model.details["vocabulary"])
    )
    return scored.select(
        *patterns.columns,
        class_label("prediction", model.details["labels"]).alias("predicted"),
        vector_to_array("probability").alias("chances"),
    )


def train(
    bugs: DataFrame, trees: int = 100, max_depth: int = 10, max_copies: int = 16
) -> TrainedModel:
    """Fit the vocabulary and forest on an 80/20 train/test split. The score is test accuracy.

    Bugs are pre-aggregated by title pattern and label, so the table is scanned once and the cost of fitting
    does not grow with its size. Falls back to keyword rules if there are too few examples or only one label.

    Each group of duplicate examples becomes at most ``max_copies`` rows that share the group's total weight.
    Bootstrap sampling draws from these rows, so a higher limit better approximates sampling individual bugs.
    """
    examples = tfidf.with_title_pattern(with_split(severity_examples(bugs), "bug_id"))
    pattern_counts = materialize(
        examples.groupBy("split", "pattern", "label").agg(count("*").alias("documents"))
    )
    num_copies = least("documents", lit(max_copies))
    count_exprs = (
        F.sum("documents").alias("documents"),
        F.sum(num_copies).alias("rows"),
    )
    label_counts = pattern_counts.groupBy("split", "label").agg(*count_exprs).collect()
    num_samples = sum(group.documents for group in label_counts)
    labels = sorted(group.label for group in label_counts if group.split == "train")
    if (
        num_samples < LEAST_EXAMPLES
        or len({group.label for group in label_counts}) < 2
        or not labels
    ):
        return TrainedModel(
            NAME, "keyword_rules", num_samples, details={"rules": SEVERITY_RULES}
        )

    train_patterns = pattern_counts.filter(col("split") == "train")
    vocabulary = tfidf.fit_vocabulary(train_patterns)
    weighted = tfidf.with_tfidf_vector(train_patterns, vocabulary).select(
        "pattern",
        col("label").alias("name"),
        "features",
        class_index("label", labels),
        (col("documents") / num_copies).alias("weight"),
        explode(sequence(lit(1), num_copies)).alias("copy"),
    )
    train_df = build_training_set(
        weighted, ["pattern", "name", "copy"], sum(group.rows for group in label_counts)
    )
    forest = fit_classifier(
        train_df, trees, max_depth, weightCol="weight", cacheNodeIds=True
    )
    details = {"labels": labels, "vocabulary": vocabulary}
    model = TrainedModel(
        NAME,
        "random_forest",
        num_samples,
        [forest],
        details=details,
        probes=sample_feature_vectors(train_df),
    )
    test_predictions = _classify(pattern_counts.filter(col("split") == "test"), model)
    model.score = (
        classification_metrics(test_predictions, weight="documents").first().accuracy
    )
    return model


def with_predicted_severity(
    titled: DataFrame, model: TrainedModel | None, row_id: str = "bug_id"
) -> DataFrame:
    """Add ``severity``, ``confidence``, ``method`` and the ``PROBABILITY_COLUMNS`` based on each row's ``title``.

    Inference runs once per distinct title pattern. Without a trained model, keyword rules are used. Rows with no
    title default to normal severity with confidence 0. In both cases the probabilities are null.
    """
    if not is_trained(model):
        rule_predictions = with_keyword_severity(
            titled, model.details["rules"] if model else SEVERITY_RULES
        )
        null_probs = [
            lit(None).cast("double").alias(name) for name in PROBABILITY_COLUMNS
        ]
        return rule_predictions.select(
            *titled.columns, "severity", "confidence", "method", *null_probs
        )

    labels = model.details["labels"]
    has_title = col("pattern.title_length") > 0
    probs = [
        col("chances")[labels.index(label)] if label in labels else lit(0.0)
        for label in SEVERITIES
    ]
    pattern_df = tfidf.with_title_pattern(titled)
    predictions = _classify(pattern_df.select("pattern").distinct(), model).select(
        "pattern",
        when(has_title, col("predicted")).otherwise("normal").alias("severity"),
        when(has_title, round_half_away(array_max("chances"), 3))
        .otherwise(0.0)
        .alias("confidence"),
        when(has_title, model.method).otherwise("default").alias("method"),
        *(
            when(has_title, round_half_away(prob, 3)).alias(name)
            for prob, name in zip(probs, PROBABILITY_COLUMNS)
        ),
    )
    return with_lookups(pattern_df, {"pattern": materialize(predictions)}, row_id).drop(
        "pattern"
    )


def predict(bugs: DataFrame, model: TrainedModel | None) -> DataFrame:
    """Predict the severity of every bug, ignoring the severity it was filed with."""
    return with_predicted_severity(
        bugs.selectExpr("id AS bug_id", "title"), model
    ).drop("title")


def evaluate_examples(bugs: DataFrame, model: TrainedModel) -> DataFrame:
    """Return each example's label, train/test split and prediction, for error analysis."""
    predictions = with_predicted_severity(
        with_split(severity_examples(bugs), "bug_id"), model
    )
    return predictions.selectExpr(
        "bug_id", "label", "split", "severity AS predicted", "method"
    ).withColumn("accuracy", lit(model.score).cast("double"))
