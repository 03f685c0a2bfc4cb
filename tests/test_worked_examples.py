"""Test report queries against hand-computed results on small inputs covering nulls, ties and boundary values."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from sprintlake.plans.catalog import all_queries
from tests.support import assert_same_rows, to_sorted_tuples, write_tables

QUERIES = all_queries()
# 2025-06-01 is a Sunday, so it is both a week boundary and a month boundary.
JUNE = datetime(2025, 6, 1)
INSTANT, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)
INNOVATION_DIMENSIONS = (
    "tech_complexity",
    "rd_activity",
    "quality_level",
    "efficiency",
    "team_capability",
    "achievement_value",
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def rows(columns: str, *values: tuple, key: str = "id") -> list[dict]:
    """Build row dicts from space-separated column names, with sequential IDs from 1 in the ``key`` column."""
    return [
        {key: row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(values, start=1)
    ]


def records(*messages: tuple[str, datetime, dict]) -> list[dict]:
    encoded = (
        (topic, 0, sent_at, json.dumps(fields)) for topic, sent_at, fields in messages
    )
    return rows("topic partition_no sent_at msg_value", *encoded, key="offset_no")


@pytest.mark.parametrize(
    "query, before",
    [("weekly_trends", date(2025, 5, 25)), ("monthly_trends", date(2025, 5, 1))],
)
def test_trends(run, query, before):
    columns = "project_id created_at status"
    tasks = rows(
        columns,
        (1, JUNE - INSTANT, "done"),
        (1, JUNE, "done"),
        (1, JUNE, "Done"),
        (1, None, "closed"),
    )
    bugs = rows(
        columns,
        (1, JUNE + 7 * DAY - INSTANT, "resolved"),
        (None, JUNE, "closed"),
        (0, JUNE, None),
    )
    assert to_sorted_tuples(run(query, tasks=tasks, bugs=bugs)) == [
        (None, 1, 1, 0, 0, 0),
        (before, 1, 1, 1, 0, 0),
        (JUNE.date(), 0, 0, 0, 2, 0),
        (JUNE.date(), 1, 2, 1, 1, 1),
    ]


def test_bug_severity_stats(run):
    bugs = rows(
        "project_id severity status created_at resolved_at",
        (1, "fatal", "resolved", JUNE, JUNE + 4.5 * HOUR),
        (1, "fatal", "active", JUNE, JUNE - HOUR),
        (1, "fatal", "resolved", None, JUNE),
        (1, "1", "closed", JUNE, JUNE),
        (None, None, None, JUNE, None),
    )
    expected = [(None, None, 1, 0, None), (1, "1", 1, 0, 0.0), (1, "fatal", 3, 2, 1.75)]
    assert_same_rows(run("bug_severity_stats", bugs=bugs), expected)


def test_member_ranking(run):
    tasks = rows(
        "assigned_to status",
        (1, "done"),
        (1, "done"),
        (1, None),
        (2, "todo"),
        (3, "done"),
        (None, "done"),
    )
    bugs = rows("assigned_to status", (2, "resolved"), (4, "resolved"))
    ranking_df = run(
        "member_ranking",
        users=rows("realname", *[("Sam",)] * 4),
        tasks=tasks,
        bugs=bugs,
    ).drop("realname")
    assert_same_rows(
        ranking_df, [(3, 60.0, 1, 1), (1, 40.0, 2, 2), (2, 40.0, 2, 3), (4, 0.0, 4, 4)]
    )


def make_innovation_scores() -> list[dict]:
    def make_review(
        project_id: int | None,
        scored_at: datetime,
        score: float | None,
        dimensions=INNOVATION_DIMENSIONS,
    ) -> list[tuple]:
        return [
            (project_id, "innovation", dimension, score, scored_at)
            for dimension in dimensions
        ]

    last_week_start = JUNE + 23 * DAY
    return rows(
        "project_id card dimension score scored_at",
        *make_review(1, last_week_start - INSTANT, 10.0),
        *make_review(1, last_week_start, 80.0),
        *make_review(1, last_week_start + DAY, 70.0),
        *make_review(1, last_week_start + DAY, 90.0),
        *make_review(1, last_week_start + DAY + HOUR, None),
        *make_review(None, JUNE, 150.0),
        *make_review(2, last_week_start, 99.0, INNOVATION_DIMENSIONS[1:]),
        key="score_id",
    )


def test_score_trend(run):
    expected = [
        (1, 7, 2, 90.0, 10.0, 12.5),
        (1, 30, 3, 90.0, 30.0, 50.0),
        (None, 30, 1, 100.0, 0.0, 0.0),
    ]
    assert_same_rows(
        run("score_trend", dimension_scores=make_innovation_scores()), expected
    )


def test_innovation_overview(run):
    expected = [(1, 90.0, "leading", 10.0, 12.5), (None, 100.0, "leading", None, None)]
    assert_same_rows(
        run("innovation_overview", dimension_scores=make_innovation_scores()), expected
    )


def test_rank_transfer_paths(run):
    scores = rows(
        "project_id card dimension score scored_at",
        (1, "path", "licensing", 70.0, JUNE),
        (1, "path", "technology_transfer", 70.0, JUNE),
        (1, "path", "technology_transfer", None, JUNE + DAY),
        (1, "path", "spin_off", 1.0, JUNE),
        (1, "path", "spin_off", 120.25, JUNE),
        (1, "path", "cooperative_development", None, JUNE),
        (None, "path", "licensing", -3.0, JUNE),
        key="score_id",
    )
    expected = [
        (1, "spin_off", 120.25, 1),
        (1, "technology_transfer", 70.0, 2),
        (1, "licensing", 70.0, 3),
    ]
    assert_same_rows(
        run("rank_transfer_paths", dimension_scores=scores),
        [*expected, (None, "licensing", -3.0, 1)],
    )


def test_snapshot_deltas(run):
    timestamps = (
        JUNE - 400 * DAY,
        JUNE + DAY - INSTANT,
        JUNE + DAY,
        JUNE + DAY,
        None,
        JUNE + 30 * DAY,
    )
    tasks = rows(
        "project_id created_at", *((1, created_at) for created_at in timestamps)
    )
    bugs = rows("project_id created_at", (1, JUNE + 30 * DAY - INSTANT), (None, JUNE))
    result_df = run(
        "snapshot_deltas",
        projects=rows("name", ("busy",), ("idle",)),
        tasks=tasks,
        bugs=bugs,
    )
    assert result_df.count() == 60
    changed_rows = [
        (project_id, snapshot_date.day, *counts)
        for project_id, snapshot_date, *counts in to_sorted_tuples(
            result_df.filter("changed").drop("changed")
        )
    ]
    assert changed_rows == [(1, 1, 2, 0, 2, 0), (1, 2, 4, 0, 2, 0), (1, 30, 4, 1, 0, 1)]


def test_cumulative_growth(run):
    tasks = rows("created_at", (JUNE - INSTANT,), (JUNE,), (None,), (JUNE + 30 * DAY,))
    bugs = rows("created_at", (JUNE,))
    stories = rows("created_at", (JUNE + 30 * DAY - INSTANT,))
    activities = rows("created_at", (JUNE - DAY,), (JUNE + DAY,))
    daily_rows = to_sorted_tuples(
        run(
            "cumulative_growth",
            tasks=tasks,
            bugs=bugs,
            stories=stories,
            activities=activities,
        )
    )
    assert [row[1:] for row in daily_rows] == [
        (2, 0, 3, 1),
        (0, 1, 3, 2),
        *[(0, 0, 3, 2)] * 27,
        (1, 0, 4, 2),
    ]


def test_title_tfidf(run):
    # All three documents share eight terms. Each also has three length-based terms with document frequency 2 or 1.
    result_df = run(
        "title_tfidf", bugs=rows("title", ("ab",), ("cd",), ("abc",), ("",), (None,))
    )
    weights = {
        (bug_id, term): (index, weight)
        for bug_id, term, index, weight in to_sorted_tuples(result_df)
    }
    idf_two_docs = math.log(4 / 3) + 1
    idf_one_doc = math.log(4 / 2) + 1
    assert len(weights) == 33
    assert (
        weights[1, "1:0"]
        == weights[2, "1:0"]
        == (0, pytest.approx(1 / math.sqrt(8 + 3 * idf_two_docs**2)))
    )
    assert weights[3, "5:3"] == (
        11,
        pytest.approx(idf_one_doc / math.sqrt(8 + 3 * idf_one_doc**2)),
    )


def test_vocabulary_breaks_frequency_ties_in_code_point_order(run):
    lengths = range(10, 50)
    terms = {
        term
        for term, in to_sorted_tuples(
            run("title_tfidf", bugs=rows("title", *(("a" * n,) for n in lengths))),
            "term",
        )
    }
    # Eight terms occur in every document. The 40 prefixed with 4:0 rank next, leaving two terms each for 26 lengths.
    assert (
        len(terms) == 100
        and {"4:0 5:49", "5:35", "5:35 6:0"} <= terms
        and "5:36" not in terms
    )


def test_model_metrics(run):
    tasks = rows(
        "estimate consumed priority",
        (10.0, 10.0, "urgent"),
        (10.0, 14.0, None),
        (0.0, 5.0),
        (5.0, None),
    )
    deals = rows(
        "sold_on total_amount",
        (JUNE, 4500.0),
        (None, 4500.0),
        (JUNE, None),
        key="deal_id",
    )
    bugs = rows(
        "title severity",
        ("崩溃 超时", "critical"),
        ("plain", "4"),
        ("", "normal"),
        ("plain", None),
    )
    assert_same_rows(
        run("model_metrics", tasks=tasks, deals=deals, bugs=bugs),
        [
            ("duration_rule", "mae", 2, 3.5),
            ("duration_rule", "rmse", 2, math.sqrt(12.5)),
            ("duration_rule", "r2", 2, 1 - 25 / 8),
            ("sales_rule", "mae", 2, 500.0),
            ("sales_rule", "rmse", 2, 500.0),
            ("sales_rule", "r2", 2, None),
            ("severity_rule", "accuracy", 2, 0.5),
        ],
    )


def test_feed_drift(run):
    topic_records = records(
        ("tasks", JUNE, {"id": 1, "status": "todo"}),
        ("tasks", JUNE, {"id": 1, "status": "done"}),
        ("tasks", JUNE - INSTANT, {"id": 1, "status": "doing"}),
        ("tasks", JUNE, {"id": 2, "status": 5}),
        ("tasks", JUNE, {"id": 3}),
        ("bugs", JUNE, {"id": 1}),
        ("bugs", JUNE, {"id": "2"}),
    )
    result_df = run(
        "feed_drift",
        topic_records=topic_records,
        tasks=rows("status", ("done",), (None,), ("",)),
    )
    assert to_sorted_tuples(result_df) == [
        ("bugs", 1, JUNE, None, None, "deleted"),
        ("tasks", 1, JUNE, "done", "done", "current"),
        ("tasks", 2, JUNE, None, None, "current"),
        ("tasks", 3, JUNE, None, "", "stale"),
    ]


def test_bug_flow_rates(run):
    topic_records = records(
        ("bugs", JUNE, {"id": 1, "status": "active"}),
        ("bugs", JUNE + MINUTE - INSTANT, {"id": 1, "status": "active"}),
        ("bugs", JUNE + MINUTE, {"id": 1, "status": "resolved"}),
        ("bugs", JUNE + HOUR, {"id": None, "status": "active"}),
        ("tasks", JUNE + HOUR, {"id": 2, "status": "active"}),
    )
    counts_by_window = {
        -4: (1, 0),
        -3: (1, 1),
        -2: (1, 1),
        -1: (1, 1),
        0: (1, 1),
        1: (0, 1),
    }
    expected = [
        (
            JUNE + minute * MINUTE,
            JUNE + (minute + 5) * MINUTE,
            opened,
            resolved,
            opened / 5,
            resolved / 5,
        )
        for minute, (opened, resolved) in counts_by_window.items()
    ]
    assert_same_rows(run("bug_flow_rates", topic_records=topic_records), expected)


def test_open_project_progress(run):
    projects = rows("status", ("doing",), ("",), ("done",), (None,), ("closed",))
    tasks = rows(
        "project_id status",
        (1, "done"),
        *[(1, None)] * 4,
        (2, "done"),
        (2, "closed"),
        (5, "done"),
    )
    result_df = run("open_project_progress", projects=projects, tasks=tasks).drop(
        "name", "status"
    )
    assert_same_rows(
        result_df,
        [(1, 5, 1, 4, 20.0, 1, 0), (2, 2, 1, 1, 50.0, 2, 2), (3, 1, 0, 1, 0.0, 0, 0)],
    )


def test_portfolio_summary(run):
    tasks = rows("status", ("done",), ("done ",), *[(None,)] * 14)
    bugs = rows("status", ("active",), (None,))
    assert to_sorted_tuples(run("portfolio_summary", tasks=tasks, bugs=bugs)) == [
        (0, 16, 1, "6.3%", 2, 1)
    ]
    assert to_sorted_tuples(run("portfolio_summary")) == [(0, 0, 0, "0%", 0, 0)]


def test_change_log_and_task_updates_parse_json_edge_cases_consistently(run):
    # Synthetic payloads with deliberately malformed or edge-case JSON.
    bodies = [
        '{"status":"done"},{"status":"todo"}]}',
        '{"status":"done","title":{"a":1,"a":2}}',
        '{"status":"done","name":{"a":1,"a":2}}',
        '{"status":"done","consumed":1e999}',
    ]
    updates = (
        ("task", "update", item_id, body)
        for item_id, body in enumerate(bodies, start=1)
    )
    tables = {
        "tasks": rows("", *[()] * 4),
        "change_requests": rows("entity op item_id body", *updates, key="seq"),
    }
    outcomes = dict(
        to_sorted_tuples(run("apply_change_log", **tables), "seq", "outcome")
    )
    assert outcomes == {1: "invalid", 2: "applied", 3: "invalid", 4: "invalid"}
    assert to_sorted_tuples(
        run("apply_task_updates", **tables).filter("status = 'done'"), "id"
    ) == [(2,)]
