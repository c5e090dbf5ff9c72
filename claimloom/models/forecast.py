"""Forecast of daily consultation volume per department, for staff planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import local_day
from claimloom.functions.sql import exprs, literal
from claimloom.plans.consultations import get_current_versions
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store

# Exponential decay factors per week. Volume drifts faster than weekly seasonality does.
_VOLUME_DECAY = 0.88
_SEASONALITY_DECAY = 0.98
# Pseudo-count of consultations that shrinks a department's seasonality towards the global profile.
_PRIOR_WEIGHT = 200


def consultation_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    start: date = date(2024, 9, 2),
    days: int = 28,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier data, and join ``actual`` counts.

    Writes the forecast to ``volume_forecast`` and its error metrics to ``volume_forecast_quality``.
    """
    store = Store(spark, store_dir)
    daily_counts = eager_checkpoint(
        get_current_versions(SourceFolder(spark, source_dir)["consultation"])
        .filter("department_id IS NOT NULL")
        .groupBy("department_id", *exprs(f"{local_day('created_at')} AS local_day"))
        .agg(*exprs("count(*) AS actual"))
    )
    joined = forecast(daily_counts, start, days).join(
        daily_counts, ["department_id", "local_day"], "left"
    )
    published = store.publish("volume_forecast", joined.fillna(0, ["actual"]))
    store["volume_forecast_quality"].replace(
        published.selectExpr(
            "sum(actual) AS held_out_consultations",
            "sum(pow(forecast - actual, 2)) AS squared_error",
            "sum(pow(recent_mean - actual, 2)) AS squared_error_of_recent_mean",
        )
    )
    return published.selectExpr("department_id", "local_day", "actual", "forecast")


def forecast(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each day as the department's smoothed weekly volume times the weekday's share.

    Also returns ``recent_mean``, the daily mean of the last four weeks, as a baseline.
    """
    history = daily_counts.filter(f"local_day < {literal(start)}").selectExpr(
        "*", f"(datediff({literal(start)}, local_day) - 1) DIV 7 AS weeks_ago"
    )
    weighted = f"actual * pow({_SEASONALITY_DECAY}, weeks_ago)"
    weekday_sums = ", ".join(
        f"sum(IF(weekday(local_day) = {n}, {weighted}, 0))" for n in range(7)
    )
    seasonality = f"struct(array({weekday_sums}) AS weekdays, sum({weighted}) AS week)"
    weight_sum = (
        f"(1 - pow({_VOLUME_DECAY}, max(weeks_ago) + 1)) / (1 - {_VOLUME_DECAY})"
    )
    department_stats = history.groupBy("department_id").agg(
        *exprs(
            f"sum(actual * pow({_VOLUME_DECAY}, weeks_ago)) / ({weight_sum}) AS volume",
            "sum(IF(weeks_ago < 4, actual, 0)) / 28 AS recent_mean",
            f"{seasonality} AS own",
        )
    )
    observed, prior = (
        f"{scope}.weekdays[weekday(local_day)]" for scope in ("own", "service")
    )
    share = f"({observed} + {_PRIOR_WEIGHT} * {prior} / service.week) / (own.week + {_PRIOR_WEIGHT})"
    forecast_dates = (
        f"sequence({literal(start)}, date_add({literal(start)}, {days - 1}))"
    )
    return (
        department_stats.withColumn("service", history.selectExpr(seasonality).scalar())
        .selectExpr("*", f"explode({forecast_dates}) AS local_day")
        .selectExpr(
            "department_id", "local_day", f"volume * {share} AS forecast", "recent_mean"
        )
    )
