"""Aggregation of related rows, to enrich a table without join fan-out."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs, literal


def with_child_flags(
    parents: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one flag column per entry of ``children``: 1 if that table has the parent's key, else 0.

    ``parents`` must have one row per key. The child tables are unioned and aggregated to one row
    per key, so only one join is needed, and it reuses any partitioning of ``parents`` by that key.
    """
    tagged = (
        df.selectExpr(key, f"{literal(flag)} AS _flag") for flag, df in children.items()
    )
    flag_exprs = (f"max(int(_flag = {literal(flag)})) AS {flag}" for flag in children)
    flags = reduce(DataFrame.union, tagged).groupBy(key).agg(*exprs(*flag_exprs))
    return parents.join(flags, key, "left").fillna(0, list(children))


def summarize_entity_events(
    events: DataFrame, entity_col: str, time_col: str, buckets: Mapping[int, str]
) -> DataFrame:
    """Return the ``first`` event time, number of ``events`` and ``bucket`` per non-null entity.

    ``buckets`` maps each bucket's minimum event count to its label.
    """
    buckets_desc = sorted(buckets.items(), reverse=True)
    cases = " ".join(
        f"WHEN count(*) >= {n} THEN {literal(label)}" for n, label in buckets_desc
    )
    agg_exprs = (
        f"min({time_col}) AS first",
        "count(*) AS events",
        f"CASE {cases} END AS bucket",
    )
    return (
        events.filter(f"{entity_col} IS NOT NULL")
        .groupBy(entity_col)
        .agg(*exprs(*agg_exprs))
    )
