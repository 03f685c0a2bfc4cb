from collections import Counter
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from sprintlake.operators import assets, quality, scorecards
from sprintlake.operators.innovation_signals import derive_innovation_dimensions
from sprintlake.plans.scorecards import queries
from tests.support import frame, to_sorted_tuples

NOW = datetime(2025, 6, 30, 12)
DIMENSIONS = list(scorecards.INNOVATION.weights)


def marks(spark, scorecard, scores):
    rows = [
        {
            "score_id": n,
            "card": scorecard.name,
            "dimension": dimension,
            "score": float(score),
            "scored_at": NOW,
        }
        for n, (dimension, score) in enumerate(zip(scorecard.weights, scores))
    ]
    return frame(spark, "dimension_scores", rows)


def test_innovation_index(spark):
    scorecard_df = scorecards.innovation_scorecard(
        marks(spark, scorecards.INNOVATION, [85, 78, 92, 75, 80, 87])
    )
    assert set(
        to_sorted_tuples(scorecard_df, "project_id", "total_score", "level")
    ) == {(None, 83.2, "excellent")}


def test_scorecard_is_empty_when_a_dimension_is_missing(spark):
    assert scorecards.innovation_scorecard(
        marks(spark, scorecards.INNOVATION, [85, 78, 92, 75, 80])
    ).isEmpty()


def test_transfer_score_rounds_half_up(spark):
    scorecard_df = scorecards.transfer_scorecard(
        marks(spark, scorecards.TRANSFER, [72, 68, 85, 78, 65])
    )
    assert to_sorted_tuples(
        scorecard_df, "total_score", "potential_level", "industry_percentile"
    ) == [(73.5, "B", 47.0)]


def test_derived_scores_cover_every_project_and_are_in_range(
    spark, awkward, awkward_dir, as_if_large
):
    derived_scores = to_sorted_tuples(
        queries.derive_innovation_dimensions(spark, awkward_dir),
        "project_id",
        "dimension",
        "score",
    )
    assert [row[:2] for row in derived_scores] == sorted(
        (p["id"], name) for p in awkward["projects"] for name in DIMENSIONS
    )
    assert all(60 <= score <= 100 for _, _, score in derived_scores)


def test_derived_scores_rank_healthy_project_above_stalled_and_empty_projects(spark):
    old_timestamp = NOW - timedelta(days=300)
    healthy_fields = {"project_id": 1, "created_at": NOW - timedelta(days=3)}
    stalled_fields = {"project_id": 2, "created_at": old_timestamp, "assigned_to": 0}
    done_fields = {
        "status": "done",
        "estimate": 20.0,
        "consumed": 20.0,
        "finished_date": NOW,
        "deadline": NOW.date(),
    }
    tasks = [
        {
            "id": n,
            "assigned_to": n % 6,
            "story_id": n % 5,
            **healthy_fields,
            **done_fields,
        }
        for n in range(30)
    ]
    overdue_fields = {
        "status": "todo",
        "estimate": 1.0,
        "deadline": old_timestamp.date(),
    }
    tasks += [{"id": 30 + n, **stalled_fields, **overdue_fields} for n in range(9)]
    bugs = [
        {
            "id": n,
            "severity": "minor",
            "status": "resolved",
            "resolved_at": NOW,
            **healthy_fields,
        }
        for n in range(9)
    ]
    bugs += [{"id": 9, "severity": "critical", "status": "active", **stalled_fields}]
    derived_df = derive_innovation_dimensions(
        frame(spark, "projects", [{"id": n} for n in (1, 2, 3)]),
        frame(spark, "tasks", tasks),
        frame(spark, "bugs", bugs),
        frame(spark, "stories", [{"id": n, "status": "done"} for n in range(5)]),
        frame(
            spark, "users", [{"id": n, "created_at": old_timestamp} for n in range(6)]
        ),
        NOW,
    )
    scores = {
        (project, name): value
        for project, name, value in to_sorted_tuples(
            derived_df, "project_id", "dimension", "score"
        )
    }
    assert all(
        scores[1, name] > scores[2, name] >= scores[3, name] == 60
        for name in DIMENSIONS
    )
    # Score components: all 5 stories delivered (1), 5 delivered vs. a typical 5 (1/2), 30 done tasks vs. a typical 15 (2/3).
    assert scores[1, "achievement_value"] == 88.9


def test_asset_catalogue(spark):
    catalogue = spark.createDataFrame(
        [
            ("a", "work", 5, 90.0, 10),
            ("b", "work", 3, 80.1, None),
            ("c", "People", 4, None, 5),
            ("d", None, None, None, 1),
        ],
        "asset_key string, category string, value_level int, quality_score double, data_volume bigint",
    )
    assert to_sorted_tuples(
        assets.filter_assets(catalogue, "work"), "asset_key", "total"
    ) == [("a", 2), ("b", 2)]
    assert to_sorted_tuples(assets.filter_assets(catalogue), "total") == [(4,)] * 4
    assert to_sorted_tuples(assets.asset_overview(catalogue)) == [
        (4, 2, "People,work", 16, 85.1, 2)
    ]
    assert to_sorted_tuples(assets.asset_overview(catalogue.filter(lit(False)))) == [
        (0, 0, "", 0, None, 0)
    ]


def test_tracker_catalogue_metrics_match_source_tables(spark, awkward, awkward_dir):
    ids_by_table = {
        table: {row["id"] for row in awkward[table]} for table in assets.TRACKER_ASSETS
    }
    catalogue = queries.tracker_asset_catalogue(spark, awkward_dir)
    for asset in catalogue.collect():
        rows, rules = awkward[asset.asset_key], quality.RULES.get(asset.asset_key, {})
        completeness = mean(value is not None for row in rows for value in row.values())
        validity = mean(
            all(
                row[column] in (None, *ids_by_table.get(rule, rule))
                for column, rule in rules.items()
            )
            for row in rows
        )
        recency_counts = Counter(
            row["created_at"] >= NOW - timedelta(days=30)
            for row in rows
            if row["created_at"]
        )
        actual = (
            asset.data_volume,
            asset.completeness,
            asset.validity,
            asset.growth_percent,
            asset.quality_score,
        )
        expected = (
            len(rows),
            100 * completeness,
            100 * validity,
            100 * recency_counts[True] / recency_counts[False],
            50 * (completeness + validity),
        )
        assert actual == pytest.approx(expected, abs=0.1)
    assert assets.asset_overview(catalogue).first().total_volume == sum(
        map(len, ids_by_table.values())
    )
