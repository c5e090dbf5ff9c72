"""Association rule mining with one or two items in the antecedent.

Itemsets are counted level by level, and candidates are generated only from smaller frequent
itemsets, as in Apriori. The limit of three items matters: a few duplicates of one large basket make
every subset of it frequent, and an unbounded search such as FP-growth would enumerate them all.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs
from claimloom.operators.joins import semi_join, skew_join
from claimloom.scratch import eager_checkpoint


def mine_association_rules(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    min_support: Fraction,
    min_confidence: Fraction,
) -> DataFrame:
    """Return rules from sorted ``given`` items to ``implied``, with baskets, confidence and lift.

    ``df`` holds distinct (basket, item) pairs. A rule's items must co-occur in at least
    ``min_baskets`` baskets and in at least the fraction ``min_support`` of all baskets.
    """
    basket_items = eager_checkpoint(
        df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS a")
    )
    total_baskets = basket_items.selectExpr("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    itemsets = eager_checkpoint(_find_frequent_itemsets(basket_items, min_count))

    rules = itemsets.filter("size(items) > 1").selectExpr(
        "*", "explode(items) AS implied"
    )
    rules = rules.selectExpr(
        "array_remove(items, implied) AS given", "implied", "baskets"
    )
    antecedents = itemsets.selectExpr("items AS given", "baskets AS with_given")
    singletons = itemsets.filter("size(items) = 1")
    consequents = singletons.selectExpr("items[0] AS implied", "baskets AS alone")
    meets_confidence = f"baskets * {min_confidence.denominator} >= with_given * {min_confidence.numerator}"
    rules = skew_join(
        skew_join(rules, antecedents, ["given"]).filter(meets_confidence),
        consequents,
        ["implied"],
    )
    return rules.selectExpr(
        "given",
        "implied",
        "baskets",
        "baskets / with_given AS confidence",
        f"baskets / with_given * {total_baskets} / alone AS lift",
    )


def _find_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted sets of one to three ``items`` found in at least ``min_count`` baskets."""
    singletons = _filter_by_support(
        basket_items.selectExpr("a", "1 AS copies"), ["a"], min_count
    )
    baskets = (
        semi_join(basket_items, singletons, ["a"])
        .groupBy("basket")
        .agg(*exprs("sort_array(collect_list(a)) AS rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(*exprs("min(basket) AS basket", "count(*) AS copies"))
    )
    candidate_pairs = _explode_next_item(
        _explode_next_item(eager_checkpoint(baskets), "a"), "b"
    ).drop("rest")
    pairs = eager_checkpoint(_filter_by_support(candidate_pairs, ["a", "b"], min_count))

    extensions = (
        semi_join(candidate_pairs, pairs, ["a", "b"])
        .groupBy("basket", "copies", "a")
        .agg(*exprs("sort_array(collect_list(b)) AS rest"))
    )
    triples = _filter_by_support(
        _explode_next_item(_explode_next_item(extensions, "b"), "c"),
        ["a", "b", "c"],
        min_count,
    )
    return (
        singletons.selectExpr("array(a) AS items", "baskets")
        .union(pairs.selectExpr("array(a, b)", "baskets"))
        .union(triples.selectExpr("array(a, b, c)", "baskets"))
    )


def _explode_next_item(df: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping only the subsequent items in ``rest``."""
    exploded = df.selectExpr("*", f"posexplode(rest) AS (place, {item_col})")
    return exploded.selectExpr(
        "* EXCEPT (rest, place)", "slice(rest, place + 2, size(rest)) AS rest"
    )


def _filter_by_support(
    df: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    support_counts = df.groupBy(*item_cols).agg(*exprs("sum(copies) AS baskets"))
    return support_counts.filter(f"baskets >= {min_count}")
