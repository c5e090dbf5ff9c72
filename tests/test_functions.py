from datetime import UTC, date, datetime

from claimloom.functions.dates import (
    calendar_months_between,
    local_day,
    local_hour,
    week_start,
)
from claimloom.functions.sql import literal
from claimloom.functions.text import normalize_name, sorted_string_agg, trim_whitespace
from claimloom.plans.feeds import IS_SUCCESSFUL
from tests.builders import utc_timestamp, day, make_df, collect_sorted


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"place int, x {data_type}", enumerate(values))
    return [result for _, result in collect_sorted(df, "place", expression)]


def test_trim_whitespace_handles_unicode(spark):
    cases = {"\t a\nb \r\n": "a\nb", "　😀 ": "😀", " \x85": "", "\x1fa": "\x1fa"}
    assert evaluate(spark, trim_whitespace("x"), "string", [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_normalize_name_ignores_case_and_extra_whitespace(spark):
    names = ["\tANA  Lé ", " ", None]
    assert evaluate(spark, normalize_name("x"), "string", names) == [
        "ana lé",
        None,
        None,
    ]


def test_is_successful_matches_any_status_containing_success(spark):
    statuses = ["Discharge SUCCESS", "Unsuccessful", "Failed", None]
    predicate = IS_SUCCESSFUL.replace("status_discharge", "x")
    assert evaluate(spark, predicate, "string", statuses) == [True, True, False, None]


def test_sorted_string_agg_keeps_duplicates_and_returns_null_for_all_null_group(spark):
    rows = [(1, "b"), (1, "a"), (1, None), (1, "b"), (2, None), (3, "")]
    make_df(spark, "key int, x string", rows).createOrReplaceTempView("texts")
    aggregated_df = spark.sql(
        f"SELECT key, {sorted_string_agg('x')} FROM texts GROUP BY key"
    )
    assert collect_sorted(aggregated_df) == [(1, "a,b,b"), (2, None), (3, "")]


def test_local_day_starts_at_1700_utc(spark):
    timestamps = [
        utc_timestamp(1, 16, 59),
        utc_timestamp(1, 17),
        datetime(1969, 12, 31, 16, tzinfo=UTC),
    ]
    expected_days = [day(1), day(2), date(1969, 12, 31)]
    assert evaluate(spark, local_day("x"), "timestamp", timestamps) == expected_days
    assert evaluate(spark, local_hour("x"), "timestamp", timestamps) == [23, 0, 23]


def test_calendar_arithmetic(spark):
    assert evaluate(spark, week_start("x"), "date", [day(7), day(8)]) == [
        day(1),
        day(8),
    ]
    months_expr = calendar_months_between(literal(day(31)), "x")
    assert evaluate(spark, months_expr, "date", [day(0), day(1), day(32)]) == [-1, 0, 1]


def test_literal_round_trips_special_characters(spark):
    text = "it's \\ \n ${spark.app.name} é"
    assert evaluate(spark, literal(text), "int", [0]) == [text]
