"""Joins that handle data skew from a hot key or from null keys.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only when both join
inputs come directly from a shuffle. A side that was just aggregated on the join key is already
partitioned by it and is not shuffled, so the usual "aggregate, then join back" is never split. The
joins here also match on a value derived from the keys, which forces that shuffle.

None of them forces a broadcast. Spark broadcasts a side when its size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimloom.functions.sql import column_list, quoted


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Join on ``keys`` in a way that lets AQE split skewed partitions of ``left``.

    The keys must have the same names and types on both sides. ``how`` is 'inner', 'left', 'semi' or
    'anti'; an inner join can be split on both sides. With ``nulls_match``, the join is null-safe.
    Otherwise rows with a null key match nothing, and are distributed evenly by the ``salt`` column
    if one is given.
    """
    right_keys = [f"_other_{key}" for key in keys]
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{quoted(key)} {equality_op} {quoted(right_key)}"
        for key, right_key in zip(keys, right_keys)
    ]
    # For null-safe equality, Spark already joins on values derived from the keys.
    if not nulls_match:
        _require_equal_types(left, right, keys)
        conditions.append(f"{_key_hash(keys, salt)} = {_key_hash(right_keys)}")
    renamed = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    joined = left.join(renamed, expr(" AND ".join(conditions)), how)
    return joined if how in ("semi", "anti") else joined.drop(*right_keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` to add its non-key columns, which are null for unmatched rows.

    When ``lookup_df`` is aggregated by ``keys`` and none of its columns is selected downstream, the
    optimizer eliminates the join, so queries on a wide plan pay only for the columns they use.
    """
    return skew_join(df, lookup_df, keys, "left", nulls_match=nulls_match, salt=salt)


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return skew_join(
        left, _distinct_keys(right, keys), keys, "semi", nulls_match=nulls_match
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return skew_join(
        left, _distinct_keys(right, keys), keys, "anti", nulls_match=nulls_match
    )


def bucket_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join on ``keys`` that are never skewed. A side bucketed by them is not shuffled.

    Broadcasting is avoided because Spark greatly underestimates the size of a few columns selected
    from a compressed table.
    """
    return left.join(right.hint("merge"), list(keys), how)


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(*map(quoted, keys)).distinct()


def _key_hash(keys: Sequence[str], salt: str | None = None) -> str:
    hash_expr = f"hash({column_list(keys)})"
    if salt is None:
        return hash_expr
    any_null = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    return f"IF({any_null}, hash({quoted(salt)}), {hash_expr})"


def _require_equal_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if key types differ: equal values would hash differently and silently not match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types.get(key) != right_types.get(key):
            raise TypeError(
                f"join key {key} is {left_types.get(key, 'missing')} on the left "
                f"and {right_types.get(key, 'missing')} on the right"
            )
