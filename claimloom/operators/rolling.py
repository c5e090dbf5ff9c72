"""Exact distinct counts over trailing windows of days, without collecting each window's members.

A member seen on a given day is active from then until the window moves past that day or the member
is seen again. A member's intervals never overlap, so summing them counts each member once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list, exprs


def rolling_distinct_count(
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    day: str,
    span: int,
    count: str,
    **totals: str,
) -> DataFrame:
    """For each key and day with data, aggregate over the ``span`` days ending on that day.

    ``count`` names the output column for the distinct member count. ``totals`` maps output column
    names to expressions to sum.
    """
    daily_totals = [f"sum({expr}) AS {name}" for name, expr in totals.items()]
    member_days = df.groupBy(*keys, member, day).agg(
        *exprs("1 AS _change", *daily_totals)
    )
    expiry = f"date_add({day}, least({_days_to_next_event(keys, member, day)}, {span}))"
    entry_struct = f"struct({column_list([day, '_change', *totals])})"
    exit_fields = ", ".join(
        [f"_expiry AS {day}", "-1 AS _change", *(f"NULL AS {name}" for name in totals)]
    )
    daily_deltas = (
        member_days.selectExpr("*", f"{expiry} AS _expiry")
        .selectExpr(*keys, f"inline(array({entry_struct}, struct({exit_fields})))")
        .groupBy(*keys, day)
        .agg(
            *exprs("sum(_change) AS _change", "max(_change) = 1 AS _has_rows"),
            *exprs(*(f"sum({name}) AS {name}" for name in totals)),
        )
    )
    window = f"PARTITION BY {column_list(keys)} ORDER BY unix_date({day})"
    rolling_totals = daily_deltas.selectExpr(
        *keys,
        day,
        "_has_rows",
        f"sum(_change) OVER ({window}) AS {count}",
        *(
            f"sum({name}) OVER ({window} RANGE {span - 1} PRECEDING) AS {name}"
            for name in totals
        ),
    )
    return rolling_totals.filter("_has_rows").drop("_has_rows")


def count_active_members(
    df: DataFrame, member: str, day: str, spans: Mapping[str, int], newcomers: str
) -> DataFrame:
    """Count distinct members in each trailing window of ``spans``, for every day in the date range.

    ``newcomers`` names the output column counting members first seen that day. Intervals with the
    same start and length are aggregated before being exploded into days, so the size of that step
    depends only on the date range.
    """
    max_span = max(spans.values())
    intervals = (
        df.selectExpr(member, day)
        .distinct()
        .selectExpr(
            f"{day} AS _start",
            f"least({_days_to_next_event([], member, day)}, {max_span}) AS _length",
            f"row_number() OVER (PARTITION BY {member} ORDER BY {day}) = 1 AS _new",
        )
        .groupBy("_start", "_length")
        .agg(*exprs("count(*) AS _members", "count_if(_new) AS _new"))
    )
    count_exprs = [
        f"sum(IF(_age < {span}, _members, 0)) AS {name}" for name, span in spans.items()
    ]
    daily_counts = (
        intervals.selectExpr("*", "explode(sequence(0, _length - 1)) AS _age")
        .groupBy(*exprs(f"date_add(_start, _age) AS {day}"))
        .agg(*exprs(*count_exprs, f"sum(IF(_age = 0, _new, 0)) AS {newcomers}"))
    )
    calendar = df.selectExpr(f"explode(sequence(min({day}), max({day}))) AS {day}")
    return calendar.join(daily_counts, day, "left").fillna(0)


def _days_to_next_event(keys: Sequence[str], member: str, day: str) -> str:
    window = f"PARTITION BY {column_list([*keys, member])} ORDER BY {day}"
    return f"datediff(lead({day}) OVER ({window}), {day})"
