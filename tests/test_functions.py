import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, posexplode

from sprintlake.functions import json_fields, times
from sprintlake.functions.numbers import (
    band,
    clamp,
    percent,
    format_percent,
    ratio,
    round_half_away,
)
from sprintlake.functions.severity import severity_code, severity_label


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def round_half_up(value: Decimal, scale: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP))


@pytest.mark.parametrize("factor", ["0.7", "0.85", "1.95", "-0.15"])
def test_product_rounding_matches_decimal_arithmetic(spark, factor):
    rounded_rows = (
        spark.range(20_000)
        .select("id", round_half_away(col("id") / 10 * float(factor), 1))
        .collect()
    )
    assert all(
        value == round_half_up(Decimal(tenths) / 10 * Decimal(factor), 1)
        for tenths, value in rounded_rows
    )


def test_percent_rounding_matches_decimal_arithmetic(spark):
    fractions_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for denominator, numerator, value in fractions_df.withColumn(
        "value", percent("part", "whole")
    ).collect():
        assert value == round_half_up(Decimal(100 * numerator) / denominator, 1)


def test_rounding_after_cancellation_and_near_zero(spark):
    near_cancellation = lit(2.5) * lit(39999.99) - lit(99999.0)
    values = evaluate_columns(
        spark,
        *(
            round_half_away(lit(value), 2)
            for value in (near_cancellation, -0.001, 0.004999)
        ),
    )
    assert list(map(str, values)) == ["0.98", "0.0", "0.0"]


def test_ratio_clamp_and_format_percent(spark):
    null_double = lit(None).cast("double")
    ratios = [
        ratio(lit(numerator), lit(denominator))
        for numerator, denominator in ((1, 0), (null_double, 2), (1, 4))
    ]
    assert evaluate_columns(spark, *ratios) == (0, 0, 0.25)
    assert evaluate_columns(
        spark, *(clamp(lit(value), 60, 100) for value in (null_double, 5.0, 850.0))
    ) == (None, 60, 100)
    assert evaluate_columns(
        spark, format_percent(lit(60.0)), format_percent(lit(100.0))
    ) == ("60.0%", "100.0%")


def test_band_with_inclusive_and_exclusive_lower_bounds(spark):
    lower_bounds = {"high": 10, "middle": 5}
    assert evaluate_columns(
        spark,
        band(lit(10), lower_bounds, "low"),
        band(lit(10), lower_bounds, "low", False),
    ) == ("high", "middle")


@pytest.mark.parametrize(
    "stored, label, code",
    [
        ("critical", "fatal", 1),
        ("2", "serious", 2),
        ("suggestion", "suggestion", 5),
        ("Fatal", None, None),
    ],
)
def test_severity_maps_to_label_and_code(spark, stored, label, code):
    assert evaluate_columns(
        spark, severity_label(lit(stored)), severity_code(lit(stored))
    ) == (label, code)


@pytest.mark.parametrize(
    "time, week, month",
    [
        (
            datetime(2024, 1, 6, 23, 59, 59, 999_999),
            date(2023, 12, 31),
            date(2024, 1, 1),
        ),
        (datetime(2024, 1, 7), date(2024, 1, 7), date(2024, 1, 1)),
        (datetime(2025, 3, 9, 2, 30), date(2025, 3, 9), date(2025, 3, 1)),
        (datetime(1969, 12, 31, 23, 59), date(1969, 12, 28), date(1969, 12, 1)),
    ],
)
def test_time_functions_use_utc_and_sunday_week_start(spark, time, week, month):
    timestamp_col = times.timestamp_literal(time)
    assert evaluate_columns(
        spark, times.week_start(timestamp_col), times.month_start(timestamp_col)
    ) == (week, month)
    hour, formatted = evaluate_columns(
        spark,
        times.floor_time(timestamp_col, times.HOUR),
        times.format_utc(timestamp_col, "dd HH:mm"),
    )
    assert (hour, formatted) == (
        time.replace(minute=0, second=0, microsecond=0),
        f"{time:%d %H:%M}",
    )


def evaluate_on_parsed_json(spark, texts, *expressions):
    json_df = spark.range(1).select(posexplode(lit(list(texts)).cast("array<string>")))
    parsed_df = json_fields.with_json_object(json_df, "col", ["a", "b"]).orderBy("pos")
    return [tuple(row) for row in parsed_df.selectExpr(*expressions).collect()]


def test_is_object_accepts_only_single_well_formed_object(spark):
    # Synthetic inputs that are deliberately malformed or not a single JSON object.
    invalid = [
        None,
        "",
        " ",
        "null",
        "[]",
        '[{"a": 1}]',
        "7",
        '"a"',
        '{"a": 1',
        '{"a": 1, "c": "cut',
        "{'a': 1}",
    ]
    invalid += ['{"a": 1} x', '{"a": 1}}', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}']
    invalid += ['{"a": 1,}', '{"c": NaN}', '{"c": 01}']
    invalid += [
        '{"a": "done"},{"a": "todo"}]}',
        '{"a": 1},null]}',
        '{"a": 1},{}],"c":[1',
        '1],"items":[{"a": 1}',
    ]
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"c": {"d": [1, 2]}}',
        '{"a": 1, "a": 2}',
        '{"corrupt": "no"}',
    ]
    valid += ['{"a": {"x": 1, "x": 2}, "b": 1}', '{"c": {"x": 1, "x": 2}}']
    assert evaluate_on_parsed_json(spark, invalid, json_fields.IS_OBJECT) == [
        (False,)
    ] * len(invalid)
    assert evaluate_on_parsed_json(spark, valid, json_fields.IS_OBJECT) == [
        (True,)
    ] * len(valid)


_JSON_KEYS = st.sampled_from(["a", "b", "items", "corrupt"])
_JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text('a"]},\\', max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_JSON_KEYS, children, max_size=3),
    max_leaves=5,
)
_JSON_OBJECTS = st.dictionaries(_JSON_KEYS, _JSON_VALUES, max_size=3).map(json.dumps)
_TRUNCATED_JSON = st.builds(
    lambda text, start, end: text[start:end],
    _JSON_OBJECTS,
    st.integers(0, 1),
    st.integers(0, 40),
)
_CONCATENATED_JSON = st.lists(
    _JSON_OBJECTS | st.sampled_from([",", "]", "}", "]}", "null", " ", '{"a":']),
    max_size=4,
).map("".join)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        _JSON_OBJECTS
        | _TRUNCATED_JSON
        | _CONCATENATED_JSON
        | _JSON_VALUES.map(json.dumps),
        min_size=60,
        max_size=60,
    )
)
def test_is_object_matches_strict_json_parser(spark, texts):
    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert evaluate_on_parsed_json(spark, texts, "col", json_fields.IS_OBJECT) == [
        (text, is_object(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "kind, readings",
    [
        (
            "string",
            {'"x\\n\\u00e9"': "x\né", '""': "", "3": None, "true": None, '["x"]': None},
        ),
        (
            "code",
            {
                '"high"': "high",
                "2": "2",
                "-7": "-7",
                "2.0": None,
                "9" * 20: "9" * 20,
                '{"x":1,"x":2}': None,
            },
        ),
        (
            "bigint",
            {
                "4294967296": 2**32,
                '"3"': None,
                "3.0": None,
                "3e0": None,
                "9" * 20: None,
            },
        ),
        ("int", {"3": 3, "4294967296": None}),
        (
            "double",
            {
                "3": 3.0,
                "2.6": 2.6,
                "1e2": 100.0,
                '"2.6"': None,
                "false": None,
                "1e999": None,
            },
        ),
        (
            "timestamp",
            {
                '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30),
                '"2025-03-09 24:00:00"': None,
            },
        ),
        ("timestamp", {'"2025-03-09T02:30:00"': None, '"2025-03-09"': None, "5": None}),
        ("date", {'"2024-02-29"': date(2024, 2, 29), '"2025-02-29"': None}),
        ("date", {'"2025-1-5"': None, '"2025-01-05\\n"': None}),
    ],
)
def test_mistyped_field_is_null_without_affecting_other_fields(spark, kind, readings):
    texts = [f'{{"a": {text}, "b": 1}}' for text in readings]
    expressions = (
        json_fields.get_value("a", kind),
        json_fields.is_mistyped("a", kind),
        json_fields.get_value("b", "int"),
    )
    assert evaluate_on_parsed_json(spark, texts, *expressions) == [
        (value, value is None, 1) for value in readings.values()
    ]


def test_distinguishes_null_fields_from_missing_and_nested_fields(spark):
    texts = ['{"a": null}', "{}", '{"b": {"a": 1}}', '{"A": 1}']
    expressions = (
        json_fields.is_supplied("a"),
        json_fields.is_json_null("a"),
        json_fields.is_mistyped("a", "int"),
    )
    assert evaluate_on_parsed_json(spark, texts, *expressions) == [
        (True, True, False),
        *[(False, False, False)] * 3,
    ]
