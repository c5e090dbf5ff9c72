"""Reconciliation of two overlapping feeds: map them to common ids and merge them into one table."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimloom.functions.sql import quoted
from claimloom.operators.joins import semi_join, anti_join, lookup_join, skew_join
from claimloom.scratch import eager_checkpoint, spill_to_parquet

# Keys with up to this many rows, duplicates included, are joined in a single task.
HOT_KEY_THRESHOLD = 200


def remap_legacy_ids(df: DataFrame, id_map: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the id that ``legacy_id`` maps to, falling back to ``own_id``.

    ``id_map`` has the columns ``legacy_id`` and ``current_id``. A legacy id with several mappings
    yields one row for each. Rows without a legacy id, which become the majority over time, skip the
    join and its shuffle.
    """
    mapped = lookup_join(df.filter("legacy_id IS NOT NULL"), id_map, ["legacy_id"])
    combined = mapped.unionByName(
        df.filter("legacy_id IS NULL"), allowMissingColumns=True
    )
    return combined.selectExpr(
        f"coalesce(current_id, own_id) AS {output_col}", "* EXCEPT (current_id)"
    )


def reconcile(
    df: DataFrame, key: str, preferred: str, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Merge each row of one feed with each row of the other that has the same non-null ``key``.

    ``df`` holds both feeds, distinguished by the boolean column ``preferred``. A merged row takes
    the preferred feed's values and falls back to the other's where those are null. Unmatched rows
    pass through unchanged. The result is deduplicated.

    This is a full outer join, in which Spark cannot split a hot key, so it runs in three branches:

    * rows with a null key skip the join;
    * hot keys with more than ``hot_key_threshold`` rows, of which there are usually none, are
      deduplicated and merged with skew joins;
    * all other rows are shuffled once and stay partitioned by key for the subsequent steps.

    Hot keys are detected from the key column alone, and every other scan of ``df`` filters for one
    feed's keyed rows or for null keys. ``df`` should therefore be a table that supports predicate
    pushdown and column pruning, not a plan with joins.
    """
    # The null literal lets the optimizer prune this branch from queries for non-null keys only.
    branches = [df.filter(f"{key} IS NULL").withColumn(key, lit(None)).drop(preferred)]
    keyed_df = df.filter(f"{key} IS NOT NULL")
    merger = _FeedMerger(
        key, preferred, [name for name in df.columns if name not in (key, preferred)]
    )

    hot_keys = keyed_df.groupBy(key).count().filter(f"count > {hot_key_threshold}")
    if not hot_keys.isEmpty():
        hot_keys = spill_to_parquet(hot_keys)
        skewed_df = eager_checkpoint(semi_join(keyed_df, hot_keys, [key]).distinct())
        branches.append(merger.merge_by_split_joins(skewed_df))
        keyed_df = anti_join(keyed_df, hot_keys, [key])
    branches.append(merger.merge_in_place(keyed_df))
    return reduce(DataFrame.unionByName, (branch.distinct() for branch in branches))


class _FeedMerger(NamedTuple):
    key: str
    preferred: str
    values: list[str]

    def merge_in_place(self, df: DataFrame) -> DataFrame:
        """Left join both feeds to the keys. Unlike a full outer join, this preserves partitioning."""
        preferred_df, fallback_df = self._apart(df)
        keys = df.select(self.key).distinct()
        return self._merged(
            keys.join(preferred_df, self.key, "left").join(
                fallback_df, self.key, "left"
            )
        )

    def merge_by_split_joins(self, df: DataFrame) -> DataFrame:
        preferred_df, fallback_df = self._apart(df)
        joined = skew_join(preferred_df, fallback_df, [self.key])
        for left, right in ((preferred_df, fallback_df), (fallback_df, preferred_df)):
            unmatched_df = anti_join(left, right, [self.key])
            joined = joined.unionByName(unmatched_df, allowMissingColumns=True)
        return self._merged(joined)

    def _apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        fallback_cols = (
            f"{quoted(name)} AS _fallback_{i}" for i, name in enumerate(self.values)
        )
        fallback_df = df.filter(f"NOT {self.preferred}").selectExpr(
            self.key, *fallback_cols
        )
        return df.filter(self.preferred), fallback_df

    def _merged(self, joined: DataFrame) -> DataFrame:
        indexed_cols = enumerate(map(quoted, self.values))
        coalesced_cols = (
            f"coalesce({name}, _fallback_{i}) AS {name}" for i, name in indexed_cols
        )
        return joined.selectExpr(self.key, *coalesced_cols)
