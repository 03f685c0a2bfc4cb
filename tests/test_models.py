"""Test the models against simple baselines on the same data and against their reloaded copies."""

from datetime import date
from functools import partial
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sprintlake.jobs import training
from sprintlake.ml import duration, features, labels, risk, sales, severity
from sprintlake.ml.model import feature_vector
from sprintlake.ml.registry import ModelRegistry
from sprintlake.operators import health, rules
from sprintlake.plans import SNAPSHOT_DAY
from sprintlake.plans.models import queries
from sprintlake.session import run_in_parallel
from sprintlake.sources.store import Store
from sprintlake.sources.tables import read_table, read_tables, stream_table
from sprintlake.streaming import triage
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    to_sorted_tuples,
    write_tables,
)

KEYWORD_HIT_FEATURES = list(features.TITLE_FEATURES[:4])


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def registry_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def models(spark, source, registry_dir) -> dict:
    """Train and register all four models at full size, and return the in-memory originals by name."""
    train_fns = [
        partial(module.train, *read_tables(spark, source, *tables))
        for module, tables in training.MODELS.values()
    ]
    trained_models = run_in_parallel(spark, train_fns)
    ModelRegistry(spark, registry_dir).register(*trained_models)
    return {model.name: model for model in trained_models}


def r_squared(label: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((label - predicted) ** 2).sum() / ((label - label.mean()) ** 2).sum()


def test_holdout_is_20_percent_across_id_ranges_and_independent_of_partitioning(
    spark, data_dir
):
    tables = read_tables(spark, str(data_dir / "sf0.1"), "bugs", "tasks", "deals")
    split_df = features.holdout_split(*tables)
    assert split_df.exceptAll(
        features.holdout_split(*(table.repartition(5) for table in tables))
    ).isEmpty()
    splits_by_dataset = (
        split_df.toPandas().sort_values("id").groupby("dataset")["split"]
    )
    assert set(splits_by_dataset.groups) == {"bug_severity", "task_duration", "sales"}
    for _, splits in splits_by_dataset:
        for subset in (
            splits,
            splits.iloc[: len(splits) // 2],
            splits.iloc[len(splits) // 2 :],
        ):
            assert (
                abs((subset == "test").sum() - len(subset) / 5)
                <= 2 * len(subset) ** 0.5 + 1
            )


def test_labels_are_indexed_in_sorted_order_and_decodable_from_saved_mapping(
    spark, awkward_dir, tmp_path, as_if_large
):
    encoded_df = training.encode_severity_labels(spark, awkward_dir, str(tmp_path))
    mapping_df = Store(spark, str(tmp_path)).read(training.SEVERITY_MAPPING)
    assert_same_rows(
        labels.decode_labels(encoded_df.drop("decoded_label"), mapping_df, "bug_id"),
        encoded_df,
    )
    indexed_labels = to_sorted_tuples(mapping_df, "label_index", "label")
    assert indexed_labels == list(
        enumerate(sorted(label for _, label in indexed_labels))
    )


@pytest.mark.parametrize("name", training.MODELS)
def test_reloaded_model_matches_original_predictions(
    spark, source, registry_dir, models, name
):
    module, tables = training.MODELS[name]
    date_args = (SNAPSHOT_DAY,) if name == sales.NAME else ()
    expected_df = module.predict(
        *read_tables(spark, source, *tables), models[name], *date_args
    )
    assert models[name].trained and models[name].version == "v1"
    assert_same_rows(
        training.predict_from_registry(spark, source, registry_dir, name, SNAPSHOT_DAY),
        expected_df,
    )


def test_severity_accuracy_is_comparable_to_keyword_count_baseline(
    spark, source, models
):
    bugs = read_table(spark, source, "bugs")
    scored_pdf = (
        severity.evaluate_examples(bugs, models[severity.NAME])
        .join(features.title_features(bugs), "bug_id")
        .toPandas()
    )
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    majority_labels = (
        train_pdf.groupby(KEYWORD_HIT_FEATURES)
        .label.agg(lambda group: group.mode()[0])
        .rename("guess")
    )
    baseline = test_pdf.join(majority_labels, on=KEYWORD_HIT_FEATURES).guess.fillna(
        train_pdf.label.mode()[0]
    )
    accuracy = (test_pdf.predicted == test_pdf.label).mean()
    assert list(scored_pdf.accuracy.unique()) == [pytest.approx(accuracy)]
    assert accuracy >= (baseline == test_pdf.label).mean() - 0.05


def test_severity_probabilities_are_consistent(spark, source, models):
    bugs = read_table(spark, source, "bugs")
    scored_pdf = severity.with_predicted_severity(
        bugs.selectExpr("id AS bug_id", "title"), models[severity.NAME]
    ).toPandas()
    titled = scored_pdf[scored_pdf.title != ""]
    untitled = scored_pdf[scored_pdf.title == ""]
    probabilities = titled[list(severity.PROBABILITY_COLUMNS)]
    assert (
        len(scored_pdf) == bugs.count()
        and ((probabilities.sum(axis=1) - 1).abs() <= 0.003).all()
    )
    assert all(
        row.confidence == row[f"p_{row.severity}"] == row[probabilities.columns].max()
        for _, row in titled.iterrows()
    )
    assert set(zip(untitled.severity, untitled.confidence, untitled.method)) == {
        ("normal", 0.0, "default")
    }
    assert untitled[probabilities.columns].isna().all(axis=None)


def test_holdout_rows_do_not_leak_into_severity_model(spark, data_dir):
    bugs = features.with_split(
        read_table(spark, str(data_dir / "sf0.001"), "bugs"), "id"
    )
    altered_bugs = bugs.withColumn(
        "title", when(col("split") == "test", "崩溃" * 40).otherwise(col("title"))
    )
    original_model = severity.train(bugs, trees=5)
    altered_model = severity.train(altered_bugs.repartition(3), trees=5)
    assert original_model.details == altered_model.details
    assert_same_rows(
        severity.predict(bugs, original_model), severity.predict(bugs, altered_model)
    )


def test_label_absent_from_training_split_is_never_predicted(spark):
    bugs = features.with_split(
        frame(spark, "bugs", [{"id": n, "title": "t" * (n + 1)} for n in range(20)]),
        "id",
    )
    bugs = bugs.withColumn(
        "severity", when(col("split") == "test", "fatal").otherwise("4")
    )
    model = severity.train(bugs, trees=3)
    assert (model.trained, model.score) == (True, 0)
    assert set(
        to_sorted_tuples(
            severity.predict(bugs, model), "severity", "p_minor", "p_fatal"
        )
    ) == {("minor", 1, 0)}


def test_streaming_triage_matches_batch_predictions(
    spark, source, registry_dir, models, tmp_path
):
    records = stream_table(spark, source, "topic_records")
    triage.start_bug_triage(records, str(tmp_path), registry_dir).awaitTermination()
    scored_df = triage.triage_table(spark, str(tmp_path)).read()
    batch_df = severity.with_predicted_severity(
        scored_df.drop("severity", "confidence", "method"), models[severity.NAME]
    )
    assert_same_rows(scored_df, batch_df.select(scored_df.columns))
    assert_matches_sql(
        scored_df.select("partition_no", "offset_no"),
        source,
        """SELECT DISTINCT partition_no, offset_no FROM topic_records
           WHERE topic = 'bugs' AND json_type(TRY_CAST(msg_value AS JSON)) = 'OBJECT'""",
    )
    assert "random_forest" in {
        method for method, in to_sorted_tuples(scored_df, "method")
    }


def test_duration_mae_is_comparable_to_mean_per_estimate_baseline(
    spark, source, models
):
    tasks = read_table(spark, source, "tasks")
    estimates = tasks.selectExpr("id AS task_id", "estimate")
    scored_pdf = (
        duration.score_examples(tasks, models[duration.NAME])
        .join(estimates, "task_id")
        .toPandas()
    )
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    baseline = test_pdf.estimate.map(train_pdf.groupby("estimate").label.mean()).fillna(
        train_pdf.label.mean()
    )
    mae = (test_pdf.predicted - test_pdf.label).abs().mean()
    assert list(scored_pdf.mae.unique()) == [pytest.approx(mae)]
    assert list(scored_pdf.r2.unique()) == [
        pytest.approx(r_squared(test_pdf.label, test_pdf.predicted))
    ]
    assert mae <= 1.25 * (baseline - test_pdf.label).abs().mean()


@pytest.mark.parametrize("assignees", [[None], [1, 2, 3]])
def test_duration_model_learns_from_many_tasks_with_low_cardinality_features(
    spark, assignees
):
    rng = Random(1)
    estimates = rng.choices([1.0, 2.0, 4.0, 8.0, 16.0, 24.0, 40.0, 80.0], k=5000)
    rows = [
        {"estimate": hours, "consumed": hours * rng.uniform(0.7, 1.3)}
        for hours in estimates
    ]
    tasks = [
        row | {"id": n, "project_id": 1, "assigned_to": rng.choice(assignees)}
        for n, row in enumerate(rows)
    ]
    irreducible_mae = np.mean([abs(row["consumed"] - row["estimate"]) for row in rows])
    assert (
        duration.train(frame(spark, "tasks", tasks), trees=10).details["mae"]
        <= 1.25 * irreducible_mae
    )


def test_predicted_duration_is_at_least_half_the_estimate(spark):
    rows = [
        {"id": n, "project_id": 1, "estimate": 40.0, "consumed": 1.0 + n % 2}
        for n in range(30)
    ]
    tasks = frame(spark, "tasks", rows)
    predictions = duration.predict(tasks, duration.train(tasks, trees=2))
    assert set(to_sorted_tuples(predictions.drop("task_id"))) == {
        (40.0, 20.0, 15.0, 30.0, "gradient_boosting")
    }


def test_risk_levels_are_decoded_with_training_labels(
    spark, source, registry_dir, models
):
    tables = read_tables(spark, source, "projects", "tasks", "bugs")
    predictions = risk.predict(*tables, models[risk.NAME])
    heuristic_columns = ("project_id", "health_score", "risk_factors")
    assert_same_rows(
        predictions.select(*heuristic_columns),
        health.project_risk_heuristic(*tables).select(*heuristic_columns),
    )
    predicted_levels = dict(to_sorted_tuples(predictions, "project_id", "risk_level"))
    examples = to_sorted_tuples(
        features.risk_features(*tables), "project_id", "risk_level"
    )
    accuracy = np.mean(
        [predicted_levels[project_id] == level for project_id, level in examples]
    )
    report = risk.feature_importance_report(
        ModelRegistry(spark, registry_dir).history()
    ).toPandas()
    assert accuracy >= 0.9 and list(report.accuracy.unique()) == [
        pytest.approx(accuracy)
    ]
    assert list(report.feature) == list(
        features.RISK_FEATURES
    ) and report.importance.sum() == pytest.approx(1)


def test_binary_forest_predicts_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    projects = frame(spark, "projects", [{"id": n} for n in range(12)])
    tasks = frame(
        spark,
        "tasks",
        [
            {"id": n, "project_id": n, "status": ("done", "todo")[n % 2]}
            for n in range(12)
        ],
    )
    tables = (projects, tasks, frame(spark, "bugs"))
    predictions = to_sorted_tuples(
        risk.predict(*tables, risk.train(*tables)), "project_id", "risk_level"
    )
    assert predictions == [(n, ("high", "critical")[n % 2]) for n in range(12)]


def test_best_sales_candidate_is_selected_and_beats_linear_baseline(
    spark, source, registry_dir, models
):
    report = (
        sales.candidate_report(ModelRegistry(spark, registry_dir).history())
        .toPandas()
        .set_index("model")
    )
    assert tuple(report.index) == sales.CANDIDATES and (report.mae <= report.rmse).all()
    assert (
        list(report.index[report.is_best])
        == [report.r2.idxmax()]
        == [models[sales.NAME].method]
    )
    assert abs(report.r2["ridge"] - report.r2["linear"]) <= 0.01

    deals = read_table(spark, source, "deals")
    predictions = sales.predict(deals, models[sales.NAME], SNAPSHOT_DAY)
    scored_pdf = features.sales_features(deals).join(predictions, "deal_id").toPandas()
    design_matrix = np.column_stack(
        [scored_pdf[list(features.SALES_FEATURES)], np.ones(len(scored_pdf))]
    )
    baseline = design_matrix @ np.linalg.lstsq(design_matrix, scored_pdf.label)[0]
    assert r_squared(scored_pdf.label, scored_pdf.predicted_amount) > r_squared(
        scored_pdf.label, baseline
    )


def test_sales_forest_is_fitted_once_without_pruning(spark, data_dir, monkeypatch):
    estimators = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda self, df: estimators.append(self) or original_fit(self, df),
    )
    sales.train(read_table(spark, str(data_dir / "sf0.001"), "deals"), trees=4)
    hyperparams = [
        (rf.getNumTrees(), rf.getMaxDepth(), rf.getMinInstancesPerNode(), rf.getSeed())
        for rf in estimators
    ]
    assert hyperparams == [(4, 15, 1, 42)]


def test_ridge_matches_closed_form_solution(spark, source):
    examples_df = features.sales_features(read_table(spark, source, "deals"))
    examples_pdf = examples_df.toPandas()
    penalty = 500.0
    inputs = examples_pdf[list(features.SALES_FEATURES)].to_numpy(float)
    label = examples_pdf.label.to_numpy()
    centred = inputs - inputs.mean(axis=0)
    expected = np.linalg.solve(
        centred.T @ centred + penalty * np.eye(6), centred.T @ (label - label.mean())
    )
    assembled_df = examples_df.withColumn(
        "features", feature_vector(features.SALES_FEATURES)
    )
    assert sales.ridge(penalty, len(examples_pdf), label.std()).fit(
        assembled_df
    ).coefficients.toArray() == pytest.approx(expected)


@pytest.mark.parametrize("name", training.MODELS)
def test_edge_case_rows_get_finite_predictions(spark, awkward_dir, as_if_large, name):
    module, tables = training.MODELS[name]
    inputs = read_tables(spark, awkward_dir, *tables)
    date_args = (SNAPSHOT_DAY,) if name == sales.NAME else ()
    model = module.train(*inputs, trees=2)
    model_pdf, fallback_pdf = (
        module.predict(*inputs, predictor, *date_args).toPandas()
        for predictor in (model, None)
    )
    assert model.trained and sorted(model_pdf.iloc[:, 0]) == sorted(
        fallback_pdf.iloc[:, 0]
    )
    predictions = model_pdf.drop(
        columns=list(severity.PROBABILITY_COLUMNS), errors="ignore"
    )
    assert predictions.notna().all(axis=None) and np.isfinite(
        predictions.select_dtypes("number")
    ).all(axis=None)


def write_small_training_set(output_dir, count: int) -> str:
    return write_tables(
        output_dir,
        projects=[{"id": 1, "name": "Relay"}],
        bugs=[
            {"id": n, "title": "崩溃" * n, "severity": str(1 + n % 2), "project_id": 1}
            for n in range(count)
        ],
        tasks=[
            {"id": n, "project_id": 1, "estimate": 2.0, "consumed": 3.0}
            for n in range(count)
        ],
        deals=[
            {"deal_id": n, "sold_on": date(2025, 6, 1 + n)} for n in range(2 * count)
        ],
    )


@pytest.mark.parametrize("count", [0, 9])
def test_falls_back_to_rules_with_too_few_examples(spark, tmp_path, count):
    source = write_small_training_set(tmp_path, count)
    projects, tasks, bugs, deals = read_tables(
        spark, source, "projects", "tasks", "bugs", "deals"
    )
    assert to_sorted_tuples(queries.train_all_models(spark, source)) == [
        ("bug_severity", max(count - 1, 0), False, "keyword_rules", None),
        ("project_risk", min(count, 1), False, "heuristic", None),
        ("task_duration", count, False, "heuristic", None),
    ]
    keyword_predictions = to_sorted_tuples(
        rules.keyword_severity(bugs), "bug_id", "severity", "confidence", "method"
    )
    assert to_sorted_tuples(queries.predict_severity(spark, source)) == [
        (*row, *[None] * 5) for row in keyword_predictions
    ]
    assert_same_rows(
        queries.predict_duration(spark, source), rules.duration_heuristic(tasks)
    )
    assert_same_rows(
        queries.predict_sales(spark, source),
        rules.sales_rule_estimate(deals, SNAPSHOT_DAY),
    )
    risk_df = queries.predict_risk(spark, source)
    assert_same_rows(
        risk_df,
        health.project_risk_heuristic(projects, tasks, bugs).select(risk_df.columns),
    )

    candidates = queries.select_sales_model(spark, source).drop("model")
    assert (
        to_sorted_tuples(candidates)
        == [(2 * count, False, None, None, None, False)] * 4
    )
    untrained = [(None, False, None)]
    assert (
        to_sorted_tuples(
            queries.train_risk_model(spark, source), "importance", "trained", "accuracy"
        )
        == untrained * 6
    )
    assert (
        to_sorted_tuples(
            queries.train_duration_model(spark, source), "predicted", "trained", "mae"
        )
        == untrained * count
    )
    assert set(
        to_sorted_tuples(
            queries.train_severity_model(spark, source), "method", "accuracy"
        )
    ) <= {("keyword_rules", None)}


def test_sales_model_trains_on_identical_deals(spark):
    deals = frame(spark, "deals", [{"deal_id": n} for n in range(20)])
    model = sales.train(deals, trees=2)
    assert (model.method, model.score) == ("linear", None)
    assert set(
        to_sorted_tuples(sales.predict(deals, model, SNAPSHOT_DAY), "predicted_amount")
    ) == {(5000.0,)}


def test_versions_increment_and_untrained_run_keeps_current_version(
    spark, data_dir, tmp_path
):
    registry_path = str(tmp_path / "models")
    source = str(data_dir / "sf0.001")
    for input_dir in (source, source, write_small_training_set(tmp_path / "few", 3)):
        training.train_models(spark, input_dir, registry_path, [risk.NAME])
    registry = ModelRegistry(spark, registry_path)
    assert [
        version
        for _, version in to_sorted_tuples(registry.history(), "trained_at", "version")
    ] == ["v1", "v2", None]
    assert (
        registry.load(risk.NAME).version,
        registry.load(risk.NAME, "v1").version,
    ) == ("v2", "v1")
    report = training.report_models(spark, registry_path).where(
        col("model").isin(risk.NAME, sales.NAME)
    )
    assert to_sorted_tuples(
        report,
        "run_no",
        "version",
        "trained",
        "is_last_run",
        "training_count",
        "current_version",
    ) == [
        (0, None, False, False, 0, "rule_based_v0"),
        (1, "v1", True, False, 3, "v2"),
        (2, "v2", True, False, 3, "v2"),
        (3, None, False, True, 3, "v2"),
    ]
    assert registry.load(duration.NAME) is None
    with pytest.raises(LookupError):
        registry.load(risk.NAME, "v3")


def test_corrupt_saved_model_fails_run_and_is_not_registered(
    spark, data_dir, models, tmp_path, monkeypatch
):
    wrong_model = models[risk.NAME].members[0]
    monkeypatch.setattr(
        type(wrong_model), "save", lambda _, path: wrong_model.write().save(path)
    )
    with pytest.raises(OSError, match="does not predict like the original"):
        training.train_models(
            spark, str(data_dir / "sf0.001"), str(tmp_path), [risk.NAME]
        )
    assert set(
        to_sorted_tuples(
            training.report_models(spark, str(tmp_path)), "run_no", "last_trained_at"
        )
    ) == {(0, None)}


def test_training_cleans_up_checkpoints(spark, data_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    training.train_models(spark, str(data_dir / "sf0.001"), str(tmp_path), [risk.NAME])
    assert set(checkpoint_dir.glob("*/rdd-*")) == existing_checkpoints


@pytest.mark.parametrize("saved", [True, False])
def test_stored_predictions_match_models_and_appear_in_prompts(
    spark, source, registry_dir, models, tmp_path, saved
):
    registry_path = registry_dir if saved else str(tmp_path / "no-models")
    predictions = training.refresh_predictions(
        spark, source, registry_path, str(tmp_path / "store")
    )
    for kind, name, stored_columns, expected_columns in (
        (
            "bug",
            severity.NAME,
            ("prediction", "confidence"),
            ("bug_id", "severity", "confidence"),
        ),
        (
            "task",
            duration.NAME,
            ("predicted_hours", "range_low"),
            ("task_id", "predicted_hours", "range_low"),
        ),
        (
            "project",
            risk.NAME,
            ("prediction", "health_score"),
            ("project_id", "risk_level", "health_score"),
        ),
    ):
        expected_df = training.predict_with_fallback(
            spark, source, name, models[name] if saved else None, SNAPSHOT_DAY
        )
        actual_df = predictions.where(col("kind") == kind)
        assert_same_rows(
            actual_df.select("id", *stored_columns, "method"),
            expected_df.select(*expected_columns, "method"),
        )
    for row in predictions.where("kind != 'task'").collect():
        prompt_values = (
            row.prediction,
            row.confidence,
            row.health_score,
            row.risk_factors,
        )
        assert all(
            str(value) in row.prompt for value in prompt_values if value is not None
        )


def test_keyword_rules_are_saved_when_severity_model_is_untrained(spark, tmp_path):
    training.train_models(
        spark,
        write_small_training_set(tmp_path / "few", 3),
        str(tmp_path / "models"),
        [severity.NAME],
    )
    saved_model = ModelRegistry(spark, str(tmp_path / "models")).load(severity.NAME)
    assert not saved_model.trained and list(saved_model.details["rules"].items()) == [
        (level, list(keywords)) for level, keywords in rules.SEVERITY_RULES.items()
    ]


def test_rejects_unknown_model_name(spark, source, tmp_path):
    with pytest.raises(ValueError, match="unknown model 'churn'"):
        training.train_models(spark, source, str(tmp_path), [risk.NAME, "churn"])
