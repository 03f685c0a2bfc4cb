"""Test rule-based predictions against hand-computed expected values."""

from datetime import date, timedelta

from sprintlake.ml.features import title_features
from sprintlake.operators import rules
from sprintlake.operators.forecast import forecast_series
from sprintlake.operators.logs import classify_log_lines
from tests.support import frame, to_sorted_tuples

MONDAY = date(2025, 6, 30)


def test_title_features_and_keyword_severity(spark):
    cases = {
        "登录页面点击按钮后白屏3秒": ("0 1 0 0 13 1", "serious", 1.0, "keyword_rules"),
        "崩溃超时": ("1 1 0 0 4 0", "fatal", 0.5, "keyword_rules"),
        "崩溃超时乱码颜色": ("1 1 1 1 8 0", "normal", 0.5, "keyword_rules"),
        "颜色颜色间距1500": ("0 1 0 2 10 1", "minor", 0.667, "keyword_rules"),
        "FATAL crash": ("0 0 0 0 11 1", "fatal", 1.0, "keyword_rules"),
        "hello😀": ("0 0 0 0 6 0", "normal", 0.5, "keyword_rules"),
        " ": ("0 0 0 0 1 1", "normal", 0.5, "keyword_rules"),
        "": ("0 0 0 0 0 0", "normal", 0.0, "default"),
    }
    bugs = frame(
        spark, "bugs", [{"id": n, "title": title} for n, title in enumerate(cases)]
    )
    joined_df = (
        title_features(bugs)
        .select("bug_id", "feature_text")
        .join(rules.keyword_severity(bugs), "bug_id")
    )
    results = to_sorted_tuples(
        joined_df, "bug_id", "feature_text", "severity", "confidence", "method"
    )
    assert [row[1:] for row in results] == list(cases.values())


def test_duration_heuristic(spark):
    cases = [(None, "high"), (4.5, "urgent"), (0.5, "Low"), (0.49, "low")]
    tasks = frame(
        spark,
        "tasks",
        [
            {"id": n, "estimate": hours, "priority": p}
            for n, (hours, p) in enumerate(cases)
        ],
    )
    assert to_sorted_tuples(rules.duration_heuristic(tasks).drop("method")) == [
        (0, 16.0, 13.6, 9.5, 20.4),
        (1, 4.5, 3.2, 2.2, 4.7),
        (2, 0.5, 0.5, 0.4, 0.8),
    ]


def test_sales_estimate_is_lower_on_weekends_and_defaults_to_run_date(spark):
    terms = {"quantity": 10.0, "unit_price": 5000.0, "discount": 500.0}
    dated_deals = [
        {"deal_id": n, "sold_on": date(2025, 6, 27 + n), **terms} for n in (0, 1)
    ]
    deals = frame(spark, "deals", [*dated_deals, {"deal_id": 2}])
    for run_date, undated_amount in ((MONDAY, 5000), (date(2025, 6, 29), 4000)):
        amounts = to_sorted_tuples(
            rules.sales_rule_estimate(deals, run_date), "deal_id", "predicted_amount"
        )
        assert amounts == [(0, 49_500), (1, 39_500), (2, undated_amount)]


def test_string_predictions_are_bucketed_and_explained(spark):
    cases = {
        "100000.01": (100_000.01, "strong growth"),
        "100000": (100_000, "steady rise"),
        " 2.5e4 ": (25_000, "mild growth"),
        "5000.01": (5000.01, "flat"),
        "5000": (5000, "needs attention"),
        **dict.fromkeys(("n/a", "NaN", None), (0, "needs attention")),
    }
    rows = [(n, text, "v3") for n, text in enumerate(cases)]
    predictions = spark.createDataFrame(
        rows, "deal_id bigint, predicted_amount string, model_version string"
    )
    results = to_sorted_tuples(rules.explain_predictions(predictions))
    assert [row[1:3] for row in results] == list(cases.values())
    for _, _, trend, explanation in results:
        assert (
            "v3" in explanation
            and trend in explanation
            and explanation.endswith(rules.TREND_ADVICE[trend])
        )


def test_forecasts_linear_series_and_skips_short_series(spark):
    rows = [
        {
            "product_id": product,
            "sold_on": MONDAY - timedelta(days=age),
            "total_amount": 7.0 - age,
        }
        for product, num_days in ((1, 7), (2, 6))
        for age in range(num_days)
    ]
    forecast_df = forecast_series(
        frame(spark, "deals", rows),
        "product_id",
        "sold_on",
        "total_amount",
        MONDAY,
        horizon=45,
    )
    forecast_rows = to_sorted_tuples(forecast_df)
    assert len(forecast_rows) == 45 and forecast_rows[6] == (
        1,
        date(2025, 7, 7),
        11.0,
        9.0,
        13.0,
        0.83,
    )
    assert forecast_rows[-1][-1] == 0.5


def test_log_lines_are_classified_before_truncation_and_numbering_includes_empty_lines(
    spark,
):
    # Synthetic build log.
    log = "dropped\n" + "x" * 400 + " ERROR\n\nWarning: slow\r\n\r\n"
    activities = frame(
        spark, "activities", [{"id": 1, "action": "built", "detail": log}]
    )
    assert to_sorted_tuples(
        classify_log_lines(activities, lines=3), "line_no", "level", "msg"
    ) == [
        (2, "err", "x" * 300),
        (4, "warn", "Warning: slow\r"),
        (5, "ok", "\r"),
    ]
