"""Approximate quantiles that return actual input values, even for decimals beyond double precision."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list, exprs
from claimloom.operators.joins import skew_join
from claimloom.scratch import spill_to_parquet


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str,
    accuracy: int,
) -> DataFrame:
    """Return, per key, the non-null count and each quantile within a rank error of 1 / ``accuracy``.

    Spark's sketch returns a double. A second pass counts the values below that estimate and each of
    the few values that round to it, then picks the one of those closest to the target rank.
    """
    df = spill_to_parquet(df.select(*keys, value_col).dropna(subset=value_col))
    probability_list = ", ".join(map(str, probabilities.values()))
    sketch = f"percentile_approx(double({value_col}), array({probability_list}), {accuracy}) AS _estimates"
    estimates = df.groupBy(*keys).agg(*exprs(f"count(*) AS {count_col}", sketch))
    candidate = f"IF(double({value_col}) = _estimate, {value_col}, NULL) AS _candidate"
    window = f"PARTITION BY {column_list(keys)}, _place ORDER BY _candidate NULLS FIRST"
    ranked = (
        skew_join(df, estimates, keys, nulls_match=True)
        .selectExpr("*", "posexplode(_estimates) AS (_place, _estimate)")
        .filter(f"double({value_col}) <= _estimate")
        .groupBy(*keys, count_col, "_place", *exprs(candidate))
        .agg(*exprs("count(*) AS _rows"))
        .selectExpr("*", f"sum(_rows) OVER ({window}) AS _reached")
    )

    def build_quantile_expr(index: int, name: str) -> str:
        value = f"IF(_place = {index}, _candidate, NULL)"
        reaches_rank = f"_reached >= {probabilities[name]}BD * {count_col}"
        return f"coalesce(min({value}) FILTER (WHERE {reaches_rank}), max({value})) AS {name}"

    return ranked.groupBy(*keys, count_col).agg(
        *exprs(*starmap(build_quantile_expr, enumerate(probabilities)))
    )
