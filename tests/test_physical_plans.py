"""Test the physical plan properties that determine whether a query scales to large tables."""

from functools import partial

import pytest

from sprintlake.jobs.publish import incremental_extract
from sprintlake.operators.logs import classify_log_lines
from sprintlake.plans.catalog import all_queries
from sprintlake.session import setting
from sprintlake.sources.tables import read_table
from tests.support import assert_same_rows

QUERIES = all_queries()
# Maximum number of shuffles allowed per query when no input is small enough to broadcast.
SHUFFLE_BUDGETS = {
    **dict.fromkeys(
        (
            "keyword_severity",
            "title_features",
            "duration_heuristic",
            "explain_predictions",
        ),
        0,
    ),
    **dict.fromkeys(
        ("training_examples", "sales_features", "holdout_split", "recent_activity"), 0
    ),
    **dict.fromkeys(
        (
            "weekly_trends",
            "bug_severity_stats",
            "resolve_time_percentiles",
            "daily_throughput",
        ),
        1,
    ),
    **dict.fromkeys(
        (
            "innovation_scorecard",
            "weakest_dimensions",
            "transfer_scorecard",
            "rank_transfer_paths",
        ),
        1,
    ),
    **dict.fromkeys(
        ("tasks_by_user", "forecast_series", "score_trend", "feed_drift"), 2
    ),
    **dict.fromkeys(
        (
            "project_health",
            "member_performance",
            "project_risk_heuristic",
            "snapshot_deltas",
        ),
        3,
    ),
}


@pytest.fixture
def plan_of(spark, data_dir, capsys, as_if_large):
    def explain(query) -> str:
        with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            (
                QUERIES[query](spark, str(data_dir / "sf0.001"))
                if isinstance(query, str)
                else query
            ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name, budget", SHUFFLE_BUDGETS.items())
def test_plan_meets_shuffle_budget_and_avoids_unscalable_operators(
    plan_of, name, budget
):
    plan = plan_of(name)
    assert plan.count("Exchange ") <= budget
    assert not any(
        node in plan
        for node in ("SinglePartition", "CartesianProduct", "NestedLoopJoin", "Python")
    )


def test_project_health_prunes_unused_columns(plan_of):
    plan = plan_of("project_health")
    assert (
        "struct<project_id:bigint,status:string,start_date:date>" in plan
        and "description" not in plan
    )


def test_high_water_mark_filter_is_pushed_down(spark, data_dir, plan_of):
    tasks = read_table(spark, str(data_dir / "sf0.001"), "tasks")
    assert "GreaterThan(id,500), LessThanOrEqual(id,900)" in plan_of(
        incremental_extract(tasks, 500, 900)
    )


@pytest.mark.parametrize(
    "name, time", [("score_trend", "scored_at"), ("daily_throughput", "finished_date")]
)
def test_time_range_filters_are_pushed_down(plan_of, name, time):
    assert f"GreaterThanOrEqual({time}," in plan_of(name)


@pytest.mark.parametrize("name", ["feed_drift"])
def test_message_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize("name", ["classify_log_lines", "conversation_context"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(name).splitlines()
    )


def test_large_log_line_limit_uses_salting(spark, data_dir, plan_of):
    activities = read_table(spark, str(data_dir / "sf0.001"), "activities")
    assert "xxhash64" in plan_of(classify_log_lines(activities, lines=2000))


@pytest.mark.parametrize("name, shuffles", [("enrich_tasks", 4), ("search_tasks", 7)])
def test_large_lookup_joins_do_not_recompute_input(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (
        plan.count("Exchange hashpartitioning") <= shuffles
        and plan.count("tasks.parquet") <= 1
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("search_")]
)
def test_single_search_page_uses_top_k_without_materializing(
    spark, data_dir, plan_of, name
):
    search = partial(QUERIES[name], spark, str(data_dir / "sf0.01"), page_size=1)
    plan = plan_of(page_df := search(page=2))
    assert (
        "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
    ) and "materialized" not in plan
    assert page_df.dtypes == (all_pages_df := search()).dtypes
    assert_same_rows(page_df, all_pages_df.filter("page = 2"))
