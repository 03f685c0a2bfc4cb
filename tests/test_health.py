"""Tests for the health and efficiency scores against hand-calculated values."""

from datetime import date

import pytest

from sprintlake.ml.features import risk_features
from sprintlake.operators import health, members
from tests.support import assert_same_rows, frame, to_sorted_tuples

TODAY = date(2025, 6, 30)


def work(spark, table, statuses, **columns):
    return frame(
        spark,
        table,
        [{"id": n, "status": status, **columns} for n, status in enumerate(statuses)],
    )


def make_project_dfs(spark, tasks, num_done, num_overdue, num_bugs, num_resolved):
    task_rows = [
        {"id": n, "project_id": 1, "status": "done" if n < num_done else "doing"}
        | ({"start_date": TODAY} if n < num_done + num_overdue else {})
        for n in range(tasks)
    ]
    bugs_df = work(
        spark,
        "bugs",
        ["resolved"] * num_resolved + ["closed"] * (num_bugs - num_resolved),
        project_id=1,
    )
    return (
        frame(spark, "projects", [{"id": 1, "name": "Relay"}]),
        frame(spark, "tasks", task_rows),
        bugs_df,
    )


@pytest.mark.parametrize(
    "counts, full, simple, label, heuristic",
    [
        (
            (10, 6, 3, 4, 1),
            (52.5, "medium"),
            (61.5, "medium"),
            "high",
            (53.5, "medium"),
        ),
        ((4, 4, 0, 2, 2), (100.0, "low"), (100.0, "low"), "medium", (100.0, "low")),
        (
            (20, 0, 20, 8, 0),
            (0.0, "critical"),
            (30.0, "high"),
            "critical",
            (0.0, "critical"),
        ),
        ((0, 0, 0, 0, 0), (30.0, "high"), (30.0, "high"), None, (30.0, "high")),
        ((3, 1, 1, 9, 5), (50.0, "medium"), (60.0, "medium"), "high", (56.0, "medium")),
    ],
)
def test_health_scores_and_risk_levels(spark, counts, full, simple, label, heuristic):
    input_dfs = make_project_dfs(spark, *counts)
    health_cols = ("health_score", "risk_level")
    assert_same_rows(
        health.project_health(*input_dfs, TODAY).select(*health_cols), [full]
    )
    assert to_sorted_tuples(health.project_health_simple(*input_dfs), *health_cols) == [
        simple
    ]
    assert to_sorted_tuples(risk_features(*input_dfs), "risk_level") == (
        [(label,)] if label else []
    )
    assert to_sorted_tuples(
        health.project_risk_heuristic(*input_dfs), *health_cols
    ) == [heuristic]


@pytest.mark.parametrize(
    "counts, factors",
    [
        ((20, 10, 0, 10, 5), ""),
        (
            (21, 10, 0, 11, 5),
            "low_completion,low_bug_resolution,task_backlog,many_unresolved_bugs",
        ),
    ],
)
def test_risk_factor_thresholds_are_exclusive(spark, counts, factors):
    assert (
        health.project_risk_heuristic(*make_project_dfs(spark, *counts))
        .first()
        .risk_factors
        == factors
    )


@pytest.mark.parametrize(
    "task_statuses, bug_statuses, score",
    [
        (["done"] * 3 + [None], ["resolved", "closed"], 65),
        ([], ["resolved"] * 2, 0),
        (["done", "Done"], [], 30),
    ],
)
def test_member_efficiency_score(spark, task_statuses, bug_statuses, score):
    users_df = frame(spark, "users", [{"id": 1, "realname": "Ash"}])
    tasks_df = work(spark, "tasks", task_statuses, assigned_to=1)
    bugs_df = work(spark, "bugs", bug_statuses, assigned_to=1)
    assert (
        members.member_performance(users_df, tasks_df, bugs_df, TODAY)
        .first()
        .efficiency_score
        == score
    )
