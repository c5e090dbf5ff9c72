"""Reproducible stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import column_list, exprs
from claimloom.operators.joins import skew_join

# A prefix of four hex digits splits each stratum into 65,536 equal-width buckets.
_PREFIX_DIGITS = 4


def stratified_hash_sample(
    df: DataFrame, strata: Sequence[str], digest: str, quota: str
) -> DataFrame:
    """Return the rows of each stratum with the smallest ``digest``, a hex string expression.

    ``quota`` is an expression over the strata and ``stratum_size`` that gives the sample size. It
    is added as the column ``drawn``, alongside ``stratum_size``.

    Row counts per digest prefix identify the buckets that contribute to the sample. Only those are
    sorted, each separately, so no task sorts a whole stratum.
    """
    bucket_keys = [*strata, "_range"]
    hashed = df.selectExpr("*", f"{digest} AS _digest")
    bucketed = hashed.selectExpr("*", f"left(_digest, {_PREFIX_DIGITS}) AS _range")
    stratum_window = f"PARTITION BY {column_list(strata)}"
    selected_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*exprs("count(*) AS _rows"))
        .selectExpr(
            *bucket_keys,
            f"sum(_rows) OVER ({stratum_window} ORDER BY _range) - _rows AS _earlier",
            f"sum(_rows) OVER ({stratum_window}) AS stratum_size",
        )
        .selectExpr("*", f"{quota} AS drawn")
        .filter("_earlier < drawn")
    )
    rank = f"_earlier + row_number() OVER (PARTITION BY {column_list(bucket_keys)} ORDER BY _digest)"
    candidates = skew_join(bucketed, selected_buckets, bucket_keys, nulls_match=True)
    ranked = candidates.selectExpr("*", f"{rank} AS _place")
    return ranked.filter("_place <= drawn").drop(
        "_digest", "_range", "_earlier", "_place"
    )
