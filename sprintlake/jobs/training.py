"""Jobs for model training, registration and batch scoring."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sprintlake.ml import duration, labels, risk, sales, severity
from sprintlake.ml.model import TrainedModel
from sprintlake.ml.registry import ModelRegistry
from sprintlake.operators.assistant import (
    with_filed_severity,
    with_bug_prompt,
    with_project_prompt,
)
from sprintlake.operators.joins import union_all
from sprintlake.session import run_in_parallel
from sprintlake.sources.scratch import scratch_scope
from sprintlake.sources.store import Store
from sprintlake.sources.tables import Tables, read_source

# Maps each model name to its module and the input tables of its train and predict functions.
MODELS = {
    severity.NAME: (severity, ("bugs",)),
    duration.NAME: (duration, ("tasks",)),
    risk.NAME: (risk, ("projects", "tasks", "bugs")),
    sales.NAME: (sales, ("deals",)),
}
TRACKER_MODELS = (severity.NAME, duration.NAME, risk.NAME)
SEVERITY_MAPPING = "severity_label_mapping"


def _validate_model_names(names: Sequence[str]) -> None:
    for name in names:
        if name not in MODELS:
            raise ValueError(f"unknown model {name!r}; choose from {', '.join(MODELS)}")


@scratch_scope()
def train_models(
    spark: SparkSession,
    source: str | Tables,
    models: str,
    names: Sequence[str] = TRACKER_MODELS,
) -> list[TrainedModel]:
    """Train the named models in parallel and register them as a single run in the registry at ``models``.

    Returns the models reloaded from the registry.
    """
    _validate_model_names(names)

    def train(name: str) -> TrainedModel:
        module, tables = MODELS[name]
        return module.train(*read_source(spark, source, *tables))

    return ModelRegistry(spark, models).register(
        *run_in_parallel(spark, [partial(train, name) for name in names])
    )


def report_models(spark: SparkSession, models: str) -> DataFrame:
    """List every run and version in the registry at ``models``, without training anything.

    Sales runs also include metrics for their ``candidates``, and ``method`` names the selected one.
    """
    return ModelRegistry(spark, models).report(list(MODELS))


def predict_with_fallback(
    spark: SparkSession,
    source: str | Tables,
    name: str,
    model: TrainedModel | None,
    run_date: date,
) -> DataFrame:
    """Score the full input table of model ``name``, falling back to rules if the model is missing or untrained."""
    module, tables = MODELS[name]
    date_kwargs = {"run_date": run_date} if module is sales else {}
    return module.predict(*read_source(spark, source, *tables), model, **date_kwargs)


def predict_from_registry(
    spark: SparkSession, source: str | Tables, models: str, name: str, run_date: date
) -> DataFrame:
    """Run :func:`predict_with_fallback` with the current version of model ``name`` in the registry at ``models``."""
    _validate_model_names([name])
    return predict_with_fallback(
        spark, source, name, ModelRegistry(spark, models).load(name), run_date
    )


@scratch_scope()
def store_predictions(
    spark: SparkSession,
    source: str | Tables,
    models: str,
    store: str,
    name: str,
    run_date: date,
) -> DataFrame:
    """Overwrite the ``<name>_predictions`` table with the output of :func:`predict_from_registry` and return it."""
    with Store(spark, store).commit() as draft:
        draft.replace(
            f"{name}_predictions",
            predict_from_registry(spark, source, models, name, run_date),
        )
    return draft.read(f"{name}_predictions")


@scratch_scope()
def refresh_predictions(
    spark: SparkSession, source: str | Tables, models: str, store: str
) -> DataFrame:
    """Overwrite the stored predictions for all bugs, tasks and projects, and the prompts that include them.

    Unregistered models fall back to rules. Returns the union of all predictions, keyed by ``kind`` and ``id``.
    """
    bugs, tasks, projects = read_source(spark, source, "bugs", "tasks", "projects")
    load_model = ModelRegistry(spark, models).load
    scorers = {
        "bug": lambda: with_bug_prompt(
            severity.with_predicted_severity(
                with_filed_severity(bugs), load_model(severity.NAME), "id"
            )
        ),
        "task": lambda: duration.predict(
            tasks, load_model(duration.NAME)
        ).withColumnRenamed("task_id", "id"),
        "project": lambda: with_project_prompt(
            risk.with_predicted_risk(projects, tasks, bugs, load_model(risk.NAME))
        ),
    }
    with Store(spark, store).commit() as draft:
        predictions = run_in_parallel(spark, scorers.values())
        draft.replace_all(
            {f"{kind}_answers": df for kind, df in zip(scorers, predictions)}
        )
    return union_all(
        draft.read(f"{kind}_answers").select(lit(kind).alias("kind"), "*")
        for kind in scorers
    )


@scratch_scope()
def encode_severity_labels(
    spark: SparkSession, source: str | Tables, store: str
) -> DataFrame:
    """Save the severity label-to-index mapping, and return labeled bugs encoded and decoded with the saved copy."""
    (bugs,) = read_source(spark, source, "bugs")
    with Store(spark, store).commit() as draft:
        draft.replace(SEVERITY_MAPPING, labels.build_label_mapping(bugs, "severity"))
    mapping = draft.read(SEVERITY_MAPPING)
    encoded = labels.encode_labels(
        bugs.filter(col("severity").isNotNull()), "severity", mapping
    )
    return labels.decode_labels(encoded, mapping).selectExpr(
        "id AS bug_id", "label_index", "decoded_label"
    )
