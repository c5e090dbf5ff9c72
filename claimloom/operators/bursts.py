"""Burst detection: finding events that occur too close together in time.

Each operator pre-aggregates events to daily counts per series, applies its rule to the counts and
joins the result back to the events. However many events an entity has, a window partition holds
only the days of one series, or the series of one day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimloom.functions.sql import column_list
from claimloom.operators.joins import skew_join


def find_daily_bursts(
    events: DataFrame,
    entity_keys: Sequence[str],
    date_col: str,
    threshold: int,
    count_col: str,
) -> DataFrame:
    """Return events whose entity's daily count, added as ``count_col``, exceeds ``threshold``."""
    keys = [*entity_keys, date_col]
    burst_days = _count_events(events, keys, count_col).filter(
        f"{count_col} > {threshold}"
    )
    return skew_join(events, burst_days, keys)


def find_sliding_window_bursts(
    events: DataFrame,
    series_keys: Sequence[str],
    date_col: str,
    within_days: int,
    min_events: int,
) -> DataFrame:
    """Return events in any sliding window that has at least ``min_events`` events of their series.

    A window's inclusive bounds are ``within_days`` apart. The added ``peak`` column is the highest
    count of any window containing the event. Only windows that start on a day with events need
    checking, since any other can be shifted forward to such a day without losing an event.
    """
    keys = [*series_keys, date_col]
    range_prefix = f"PARTITION BY {column_list(series_keys)} ORDER BY unix_date({date_col}) RANGE BETWEEN"
    forward_window = f"{range_prefix} CURRENT ROW AND {within_days} FOLLOWING"
    trailing_window = f"{range_prefix} {within_days} PRECEDING AND CURRENT ROW"
    peaks = (
        _count_events(events, keys, "_events")
        .selectExpr(*keys, f"sum(_events) OVER ({forward_window}) AS _span")
        .selectExpr(*keys, f"max(_span) OVER ({trailing_window}) AS peak")
        .filter(f"peak >= {min_events}")
    )
    return skew_join(events, peaks, keys)


def find_anchored_bursts(
    events: DataFrame,
    entity_keys: Sequence[str],
    series_col: str,
    date_col: str,
    within_days: int,
) -> DataFrame:
    """Return events flagged by the anchor rule. An entity has one series per ``series_col`` value.

    1. An event is a hit if the event two positions before it is at most ``within_days`` older.
    2. A hit marks its own day and the previous event's day, across all series of the entity.
    3. A series' anchor is its third event among those on marked days.
    4. The series' events on the days of the anchor and of its two preceding events are flagged.

    A series therefore has at most one anchor, and events on days 1, 2 and 3 alone flag nothing. See
    ``find_sliding_window_bursts`` for a rule that finds every burst.
    """
    keys = [*entity_keys, series_col, date_col]
    burst_days = find_anchored_burst_days(
        events.groupBy(*keys).count(), entity_keys, series_col, date_col, within_days
    )
    return skew_join(events, burst_days, keys, "semi")


def find_anchored_burst_days(
    counts: DataFrame,
    entity_keys: Sequence[str],
    series_col: str,
    date_col: str,
    within_days: int,
) -> DataFrame:
    """Return the days that ``find_anchored_bursts`` flags, given each series' daily ``count``."""
    series_window = (
        f"PARTITION BY {column_list([*entity_keys, series_col])} ORDER BY {date_col}"
    )
    lagged = _with_lagged_days(
        counts.withColumnRenamed("count", "_events"), series_window, date_col
    )
    marked_days = _filter_flagged_days(
        lagged, series_window, entity_keys, date_col, within_days
    )

    prior_count = (
        f"sum(_events) OVER ({series_window} ROWS UNBOUNDED PRECEDING) - _events"
    )
    anchors = marked_days.selectExpr("*", f"{prior_count} AS _earlier").filter(
        "_earlier < 3 AND _earlier + _events >= 3"
    )
    # For each marked event on an earlier day, one of the anchor's two preceding events falls before
    # the anchor's day, so include one more lagged date.
    burst_dates = (
        f"slice(array({date_col}, _one_back, _two_back), 1, int(_earlier) + 1)"
    )
    return anchors.selectExpr(
        *entity_keys, series_col, f"explode({burst_dates}) AS {date_col}"
    )


def _count_events(events: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return events.groupBy(*keys).agg(expr(f"count(*) AS {count_col}"))


def _with_lagged_days(
    daily_counts: DataFrame, series_window: str, date_col: str
) -> DataFrame:
    """Add the dates of the two events preceding each day; drop series with fewer than 3 events."""
    lag1_date = f"lag({date_col}) OVER ({series_window})"
    lag2_date = (
        f"IF(lag(_events) OVER ({series_window}) > 1, {lag1_date}, "
        f"lag({date_col}, 2) OVER ({series_window}))"
    )
    unbounded_window = (
        f"{series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return daily_counts.selectExpr(
        "*",
        f"{lag1_date} AS _one_back",
        f"{lag2_date} AS _two_back",
        f"sum(_events) OVER ({unbounded_window}) AS _series_events",
    ).filter("_series_events >= 3")


def _filter_flagged_days(
    df: DataFrame,
    series_window: str,
    entity_keys: Sequence[str],
    date_col: str,
    within_days: int,
) -> DataFrame:
    """Keep the days marked by a hit in any series of the entity."""
    first_is_hit = f"datediff({date_col}, _two_back) <= {within_days}"
    later_is_hit = f"_events > 2 OR (_events = 2 AND datediff({date_col}, _one_back) <= {within_days})"
    precedes_hit = f"lead({first_is_hit}) OVER ({series_window})"
    entity_day_window = f"PARTITION BY {column_list([*entity_keys, date_col])}"
    return (
        df.selectExpr(
            "*", f"{first_is_hit} OR {later_is_hit} OR {precedes_hit} AS _marks"
        )
        .selectExpr("*", f"max(_marks) OVER ({entity_day_window}) AS _marked")
        .filter("_marked")
    )
