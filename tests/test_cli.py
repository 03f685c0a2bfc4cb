import inspect
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from sprintlake import cli
from sprintlake.sources.store import Store
from tests.support import to_arrow_table, to_sorted_tuples


def test_end_to_end_from_load_to_live_health(
    spark, awkward, awkward_dir, tmp_path, capsys
):
    store, topics, live_store = (
        str(tmp_path / name) for name in ("store", "topics", "live")
    )
    cli.main(["load", "--source", awkward_dir, "--store", store])
    cli.main(
        ["full-marts", "--source", store, "--store", store, "--run-date", "2025-07-01"]
    )
    assert "training_examples" in capsys.readouterr().out
    cli.main(["sync", "--source", store, "--topics", topics, "--store", store])
    assert json.loads(capsys.readouterr().out)["sent"]["tasks"] == len(awkward["tasks"])
    cli.main(["live-health", "--topics", topics, "--store", live_store])

    mart_df = Store(spark, store).read("project_health").filter("task_total > 0")
    assert set(to_sorted_tuples(mart_df, "updated_at")) == {(date(2025, 7, 1),)}
    health_cols = ("project_id", "health_score", "risk_level")
    assert set(to_sorted_tuples(mart_df, *health_cols)) <= set(
        to_sorted_tuples(
            Store(spark, live_store).read("live_project_health"), *health_cols
        )
    )


def test_query_writes_result_to_store(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "--query",
            "recent_activity",
            "--source",
            awkward_dir,
            "--store",
            str(tmp_path),
        ]
    )
    assert Store(spark, str(tmp_path)).read("recent_activity").count() == 20


def test_supports_table_name_overrides_and_lists_unused_folders(
    spark, tmp_path, capsys
):
    pq.write_table(
        to_arrow_table("tasks", [{"id": 1, "status": "done"}]),
        tmp_path / "app_task.parquet",
    )
    source_args = ["--source", str(tmp_path), "--table-names", "tasks=app_task"]
    store = str(tmp_path / "store")
    for _ in range(2):
        cli.main(
            [
                "query",
                "--query",
                "task_status_distribution",
                *source_args,
                "--store",
                store,
            ]
        )
    assert "done" in capsys.readouterr().out
    cli.main(["unused-folders", "--store", store])
    assert len(json.loads(capsys.readouterr().out)) == 1
    cli.main(["models", "--models", store])
    assert {run["current_version"] for run in json.loads(capsys.readouterr().out)} == {
        "rule_based_v0"
    }


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_options_match_job_signature(name):
    command = cli.COMMANDS[name]
    inspect.signature(command.run).bind(
        "spark", **dict.fromkeys(f"{command.required} {command.optional}".split())
    )


@pytest.mark.parametrize(
    "line",
    ["", "load --source here", "train --source here --models there --names churn"],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.parse(line.split())
