"""Data skipping: read only the parts of a large table that can contain the given ids.

A join finds the rows for a few ids only after the whole table has been decoded. A range predicate
is pushed down to the scan, where Parquet skips every row group and page outside the ranges. Ids
increase over time and new rows mostly refer to recent ids, so most of the history is skipped.
"""

from collections.abc import Sequence
from heapq import nlargest

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from claimloom.functions.sql import column_list, exprs

# At this log-scale resolution, all 64-bit integers fall into fewer than 33,000 buckets.
_CELLS_PER_DOUBLING = 256
# Maximum size of a Bloom filter in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 18


class IdRanges:
    """A small set of ranges that together cover all values of an integer column."""

    def __init__(self, rows: DataFrame, column: str, at_most: int = 16) -> None:
        bucket_expr = f"signum({column}) * ceil(log2(1 + abs(double({column}))) * {_CELLS_PER_DOUBLING})"
        bound_exprs = exprs(f"min({column}) AS low", f"max({column}) AS high")
        buckets = rows.groupBy(*exprs(bucket_expr)).agg(*bound_exprs).collect()
        self._has_null = any(bucket.low is None for bucket in buckets)

        bounds = sorted(
            (bucket.low, bucket.high) for bucket in buckets if bucket.low is not None
        )
        gaps = {i: bounds[i][0] - bounds[i - 1][1] for i in range(1, len(bounds))}
        largest_gaps = nlargest(at_most - 1, gaps, key=gaps.get)
        splits = [0, *sorted(largest_gaps), len(bounds)] if bounds else []
        self._ranges = [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in zip(splits, splits[1:])
        ]

    def contain(self, column: str) -> str:
        """Return a SQL predicate for ``column`` being in a range, or null if the input had nulls."""
        conditions = [
            f"({column} >= {low}L AND {column} <= {high}L)"
            for low, high in self._ranges
        ]
        if self._has_null:
            conditions.append(f"{column} IS NULL")
        return " OR ".join(conditions) or "false"


def id_range_predicate(keys_df: DataFrame | None) -> str:
    """Return a SQL range predicate on the first column of ``keys_df`` if it is a bigint, else true."""
    if keys_df is None or keys_df.dtypes[0][1] != "bigint":
        return "true"
    return IdRanges(keys_df, keys_df.columns[0]).contain(keys_df.columns[0])


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the rows whose ``keys`` may exist in ``other``, or with 'anti', all remaining rows.

    The keys must have the same types on both sides. Each key, including null, sets one bit of a
    bounded Bloom filter that is broadcast, so ``rows`` is reduced ahead of an exact join without a
    shuffle. False positives are possible, but false negatives are not.
    """
    key_hash = f"xxhash64({column_list(keys)})"
    word_index = f"shiftright({key_hash}, 6) & {_BLOOM_FILTER_WORDS - 1}"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = other.groupBy(*exprs(f"{word_index} AS _word")).agg(
        *exprs(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"({word_index}) = _word AND (_bits & {bit_mask}) <> 0"),
        how,
    )
