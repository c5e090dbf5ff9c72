"""Ordered window calculations over groups that can be far too large for one task.

Each group is range-partitioned into consecutive blocks. One window runs within each block, a second
runs over one summary row per block, and the carry-over from preceding blocks is joined back.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list, exprs
from claimloom.operators.joins import lookup_join
from claimloom.scratch import eager_checkpoint

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add a cumulative sum per key for each of ``totals`` (column name to expression).

    ``order`` names the columns to sort by within a key; it should leave no ties.
    """
    block_keys = [*keys, "_block"]
    partitioned = _assign_range_blocks(df, keys, order)
    preceding_window = (
        f"PARTITION BY {column_list(keys)} ORDER BY _block {_PRECEDING_FRAME}"
    )
    block_offsets = (
        partitioned.groupBy(*block_keys)
        .agg(*exprs(*(f"sum({expr}) AS {name}" for name, expr in totals.items())))
        .selectExpr(
            *block_keys,
            f"count(*) OVER ({preceding_window}) AS _earlier_blocks",
            *(
                f"sum({name}) OVER ({preceding_window}) AS _earlier_{name}"
                for name in totals
            ),
        )
        .filter("_earlier_blocks > 0")
    )
    block_window = f"PARTITION BY {column_list(block_keys)} ORDER BY {column_list(order)} {_CUMULATIVE_FRAME}"
    local_totals = partitioned.selectExpr(
        "*",
        *(
            f"sum({expr}) OVER ({block_window}) AS _own_{name}"
            for name, expr in totals.items()
        ),
    )
    return lookup_join(
        local_totals, block_offsets, block_keys, nulls_match=True
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce(_own_{name}, 0) + coalesce(_earlier_{name}, 0) AS {name}"
            for name in totals
        ),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return, per key, the count and the value at rank ceil(p * count) for each probability p."""
    value_counts = df.groupBy(*keys, value_col).agg(*exprs("count(*) AS _repeats"))
    ranked = eager_checkpoint(
        with_running_totals(value_counts, keys, [value_col], {"_reached": "_repeats"})
    )
    group_sizes = ranked.groupBy(*keys).agg(*exprs(f"max(_reached) AS {count_col}"))
    quantile_exprs = (
        f"min({value_col}) FILTER (WHERE _reached >= {probability}BD * {count_col}) AS {name}"
        for name, probability in probabilities.items()
    )
    joined = lookup_join(ranked, group_sizes, keys, nulls_match=True)
    return joined.groupBy(*keys, count_col).agg(*exprs(*quantile_exprs))


def collapse_into_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_col`` (null-safe) into periods.

    ``time_col`` must be unique within a key. Each period has a 1-based ``period_no``,
    ``valid_from``, and ``valid_to``, which is the start of the next period or null.
    """
    block_keys = [*keys, "_block"]
    block_window = f"PARTITION BY {column_list(block_keys)} ORDER BY {time_col}"
    is_run_start = f"row_number() OVER ({block_window}) = 1 OR NOT {value_col} <=> lag({value_col}) OVER ({block_window})"
    run_starts = (
        _assign_range_blocks(df, keys, [time_col])
        .selectExpr(*block_keys, time_col, value_col, f"{is_run_start} AS _changed")
        .filter("_changed")
        .selectExpr(
            *block_keys,
            time_col,
            value_col,
            f"row_number() OVER ({block_window}) AS _run",
            f"lead({time_col}) OVER ({block_window}) AS _next_start",
        )
    )
    joined = lookup_join(
        run_starts,
        _resolve_block_boundaries(run_starts, keys, time_col, value_col),
        block_keys,
        nulls_match=True,
    )
    return joined.filter("_run > coalesce(_continued, 0)").selectExpr(
        *keys,
        "int(_run + coalesce(_earlier_runs - _continued, 0)) AS period_no",
        value_col,
        f"{time_col} AS valid_from",
        "coalesce(_next_start, _later_start) AS valid_to",
    )


def _resolve_block_boundaries(
    run_starts: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Determine how runs continue across block boundaries, for keys that span several blocks."""
    summaries = run_starts.groupBy(*keys, "_block").agg(
        *exprs(
            "count(*) AS _runs",
            f"min_by({value_col}, _run) AS _first_value",
            f"max_by({value_col}, _run) AS _last_value",
            f"min({time_col}) AS _first_start",
            "min(_next_start) AS _second_start",
        )
    )
    window = f"PARTITION BY {column_list(keys)} ORDER BY _block"
    is_continuation = f"row_number() OVER ({window}) > 1 AND _first_value <=> lag(_last_value) OVER ({window})"
    first_period_start = "IF(_continued = 1, _second_start, _first_start)"
    return (
        summaries.selectExpr("*", f"int({is_continuation}) AS _continued")
        .selectExpr(
            *keys,
            "_block",
            "_continued",
            f"sum(_runs - _continued) OVER ({window} {_PRECEDING_FRAME}) AS _earlier_runs",
            f"min({first_period_start}) OVER ({window} DESC {_PRECEDING_FRAME}) AS _later_start",
        )
        .filter("_earlier_runs IS NOT NULL OR _later_start IS NOT NULL")
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into numbered blocks of roughly equal size.

    The checkpoint ensures that all consumers see the same block boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return eager_checkpoint(
        partitioned.selectExpr("*", "spark_partition_id() AS _block")
    )
