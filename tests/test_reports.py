"""Test reports with non-default parameters and reports that have no exact SQL equivalent."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta, timezone

from sprintlake.operators import distributions, trends, variance
from sprintlake.operators.departments import department_workload_rollup
from sprintlake.operators.feed_audits import late_record_audit
from tests.support import frame, to_sorted_tuples

NOON = datetime(2025, 6, 30, 12)


def test_resolve_time_percentiles_are_within_one_percent_rank_error(spark):
    sample_exponential = random.Random(1).expovariate
    sample_sizes = {1: 20_000, 2: 1, None: 40}
    minutes_by_product = {
        product: [round(sample_exponential(0.001)) for _ in range(size)]
        for product, size in sample_sizes.items()
    }
    rows = [
        {
            "product_id": product,
            "created_at": NOON,
            "resolved_at": NOON + timedelta(minutes=duration),
        }
        for product, durations in minutes_by_product.items()
        for duration in (*durations, -5)
    ]
    bugs = frame(
        spark, "bugs", [*rows, {"product_id": 3, "created_at": NOON}]
    ).repartition(5)
    for product, count, *quantiles in distributions.resolve_time_percentiles(
        bugs
    ).collect():
        hours = sorted(duration / 60 for duration in minutes_by_product.pop(product))
        assert count == len(hours) and quantiles == sorted(quantiles)
        for probability, quantile in zip(
            distributions.RESOLUTION_QUANTILES.values(), quantiles
        ):
            ranks = range(
                bisect_left(hours, quantile) + 1, bisect_right(hours, quantile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
    assert not minutes_by_product


def test_throughput_windows_are_start_inclusive_and_end_at_timezone_aware_as_of(spark):
    ages = (
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(days=1),
        timedelta(days=2),
        timedelta(days=2, seconds=1),
    )
    tasks = frame(spark, "tasks", [{"finished_date": NOON - age} for age in ages])
    as_of = datetime(2025, 6, 30, 20, tzinfo=timezone(timedelta(hours=8)))
    assert to_sorted_tuples(
        trends.daily_throughput(tasks, frame(spark, "bugs"), as_of, days=2)
    ) == [
        (0, datetime(2025, 6, 28, 12), "06-28", 1, 0),
        (1, datetime(2025, 6, 29, 12), "06-29", 2, 0),
    ]


def test_record_exactly_at_lateness_threshold_is_not_late(spark):
    rows = [
        {
            "topic": "tasks",
            "partition_no": 0,
            "offset_no": offset,
            "sent_at": NOON - timedelta(seconds=age),
        }
        for offset, age in enumerate((0, 60, 60.5))
    ]
    late_df = late_record_audit(
        frame(spark, "topic_records", rows + rows), lateness=timedelta(minutes=1)
    )
    assert to_sorted_tuples(late_df, "offset_no", "newest_before", "late_seconds") == [
        (2, NOON, 60.5)
    ]


def test_over_and_underestimates_cancel_in_bias_but_not_in_absolute_error(spark):
    rows = [
        {"assigned_to": 1, "status": "done", "estimate": 10.0, "consumed": hours}
        for hours in (5.0, 10.0, 15.0)
    ]
    accuracy_df = variance.estimate_accuracy(
        frame(spark, "users", [{"id": 1}, {"id": 2}]), frame(spark, "tasks", rows)
    )
    assert to_sorted_tuples(
        accuracy_df, "user_id", "bias_percent", "error_percent", "met_percent"
    ) == [(1, 0.0, 33.3, 33.3)]


def test_schedule_variance_is_negative_when_progress_lags_elapsed_time(spark):
    projects = frame(
        spark,
        "projects",
        [{"id": 1, "start_date": date(2025, 6, 1), "end_date": date(2025, 6, 21)}],
    )
    status_deadlines = (("closed", 2), ("doing", 8), ("todo", 11), (None, 20))
    rows = [
        {"project_id": 1, "status": status, "deadline": date(2025, 6, day)}
        for status, day in status_deadlines
    ]
    variance_df = variance.schedule_variance(
        projects, frame(spark, "tasks", rows), date(2025, 6, 11)
    )
    assert to_sorted_tuples(
        variance_df, "variance_points", "late_tasks", "most_days_late"
    ) == [(-25.0, 1, 3)]


def test_rollup_handles_deep_hierarchy_rooted_in_a_cycle(spark):
    depth = 150
    chain = [{"id": n, "parent_id": n - 1} for n in range(3, depth)]
    departments = frame(
        spark,
        "departments",
        [*({"id": n, "parent_id": (n + 1) % 3} for n in range(3)), *chain],
    )
    users = frame(spark, "users", [{"id": 1, "department_id": depth - 1}])
    tasks = frame(spark, "tasks", [{"id": 1, "assigned_to": 1, "status": "todo"}])
    rollup_df = department_workload_rollup(
        departments, users, tasks, frame(spark, "bugs")
    )
    assert to_sorted_tuples(rollup_df.drop("name")) == [
        (n, depth if n < 3 else depth - n, 1, 1, 0) for n in range(depth)
    ]
