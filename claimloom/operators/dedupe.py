"""Deduplication and top-N selection per key.

Rows are reduced map-side before the shuffle, so a hot key sends only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list, exprs


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    ``order_by`` holds sort expressions such as ``"amount DESC"``. It should break all ties between
    distinct rows, or the result depends on input order.
    """
    window = f"PARTITION BY {column_list(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``time_cols`` descending with nulls last.

    Ties are broken by the remaining columns, ascending from left to right, so the result never
    depends on partitioning or row order.
    """
    order_by = [f"{name} DESC" for name in time_cols]
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *time_cols)]
    if tiebreak_cols:
        order_by.append(column_list(tiebreak_cols))
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the minimum tuple of ``columns`` per key (nulls first), plus any ``agg_exprs``."""
    min_expr = f"min(struct({column_list(columns)})) AS _smallest"
    grouped = df.groupBy(*keys).agg(*exprs(min_expr, *agg_exprs))
    return grouped.selectExpr("*", "_smallest.*").drop("_smallest")
