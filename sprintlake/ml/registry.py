"""Model registry: versioned model storage, the current version of each model, and training run history."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get_json_object,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from sprintlake.ml.boosting import BoostedTrees
from sprintlake.ml.forest import Forest
from sprintlake.ml.model import TrainedModel
from sprintlake.session import run_in_parallel, empty_dataframe
from sprintlake.sources.files import OwnFolder
from sprintlake.sources.store import Store

HISTORY_TABLE = "training_history"
# Version reported for a model that has never been saved and falls back to the rules.
FALLBACK_VERSION = "rule_based_v0"
_HISTORY_SCHEMA = """
    model string, version string, trained_at timestamp, samples bigint, trained boolean, method string, score double,
    details string"""
_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        BoostedTrees,
        Forest,
        GBTRegressionModel,
        LinearRegressionModel,
        RandomForestClassificationModel,
        RandomForestRegressionModel,
    )
}


class ModelRegistry:
    """A registry of versioned models, backed by the store at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._store = Store(spark, location)

    def register(self, *models: TrainedModel) -> list[TrainedModel]:
        """Record a training run in the history and save each usable model as a new version.

        A model is usable if it was trained or has fallback ``rules``; otherwise the previous version remains current.
        Usable models are returned as reloaded from storage. If a reloaded model's predictions differ from the
        original's, the run fails and nothing is registered.
        """
        with self._store.commit() as transaction:
            save_fns = []
            for model in models:
                if model.trained or "rules" in model.details:
                    versions = transaction.notes.setdefault("models", {}).setdefault(
                        model.name, []
                    )
                    model.version = f"v{len(versions) + 1}"
                    folder = self._store.new_folder(
                        f"model-{model.name}-{model.version}"
                    )
                    versions.append(folder.name)
                    save_fns.append(partial(self._save_and_reload, model, folder))
            write_history = partial(
                transaction.put,
                HISTORY_TABLE,
                self._history_rows(models),
                str(transaction.version + 1),
            )
            reloaded = {
                model.name: model
                for model in run_in_parallel(self._spark, [write_history, *save_fns])[
                    1:
                ]
            }
        return [reloaded.get(model.name, model) for model in models]

    def load(self, name: str, version: str | None = None) -> TrainedModel | None:
        """Load a model's latest version, or a specific ``version`` such as ``"v1"``. Return None if none was saved."""
        saved_folders = self._store.snapshot().notes.get("models", {}).get(name, [])
        folders_by_version = {
            f"v{number}": folder for number, folder in enumerate(saved_folders, start=1)
        }
        if version is not None and version not in folders_by_version:
            raise LookupError(f"model {name} has no version {version}")
        return (
            self._read(folders_by_version.get(version, saved_folders[-1]))
            if saved_folders
            else None
        )

    def history(self) -> DataFrame:
        """Return one row per training run and model, with ``details`` as JSON."""
        snapshot = self._store.snapshot()
        return (
            snapshot.read(HISTORY_TABLE)
            if snapshot.has(HISTORY_TABLE)
            else empty_dataframe(self._spark, _HISTORY_SCHEMA)
        )

    def report(self, model_names: Sequence[str]) -> DataFrame:
        """Return every run of the given models, numbered from 1, with each model's current version and last run time.

        A model with no runs gets a single row with ``run_no`` 0.
        """
        ordered_window = Window.partitionBy("model").orderBy("trained_at")
        model_window = Window.partitionBy("model")
        runs_df = self.history().withColumn("run_no", row_number().over(ordered_window))
        model_runs_df = (
            self._spark.tvf.explode(lit(list(model_names)))
            .toDF("model")
            .join(runs_df, "model", "left")
        )
        latest_version = max_by(
            "version", when(col("version").isNotNull(), col("run_no"))
        ).over(model_window)
        run_count = count("trained_at").over(model_window)
        return model_runs_df.fillna({"run_no": 0, "trained": False}).select(
            *"model run_no version samples trained method score".split(),
            ((col("run_no") == run_count) & (col("run_no") > 0)).alias("is_last_run"),
            run_count.alias("training_count"),
            coalesce(latest_version, lit(FALLBACK_VERSION)).alias("current_version"),
            F.max("trained_at").over(model_window).alias("last_trained_at"),
            get_json_object("details", "$.candidates").alias("candidates"),
        )

    def _save_and_reload(self, model: TrainedModel, folder: OwnFolder) -> TrainedModel:
        member_types = [type(member).__name__ for member in model.members]
        folder.write_text(
            "model.json",
            json.dumps(vars(model) | {"members": member_types}, ensure_ascii=False),
        )
        run_in_parallel(
            self._spark,
            [
                partial(member.save, folder / str(index))
                for index, member in enumerate(model.members)
            ],
        )
        reloaded = self._read(folder.name)
        if reloaded.probe_answers() != model.probe_answers():
            raise OSError(
                f"the saved copy of model {model.name} does not predict like the original"
            )
        return reloaded

    def _read(self, folder_name: str) -> TrainedModel:
        metadata = json.loads(self._store.folder.read_text(f"{folder_name}/model.json"))
        load_fns = [
            partial(
                _MODEL_TYPES[member_type].load,
                self._store.folder / f"{folder_name}/{index}",
            )
            for index, member_type in enumerate(metadata["members"])
        ]
        return TrainedModel(
            **(metadata | {"members": run_in_parallel(self._spark, load_fns)})
        )

    def _history_rows(self, models: tuple[TrainedModel, ...]) -> DataFrame:
        now = datetime.now(UTC)
        rows = [
            struct(
                lit(model.name).alias("model"),
                lit(model.version).cast("string").alias("version"),
                lit(now).alias("trained_at"),
                lit(model.samples).cast("bigint").alias("samples"),
                lit(model.trained).alias("trained"),
                lit(model.method).alias("method"),
                lit(model.score).cast("double").alias("score"),
                lit(json.dumps(model.details, ensure_ascii=False)).alias("details"),
            )
            for model in models
        ]
        return self._spark.tvf.inline(array(*rows))
