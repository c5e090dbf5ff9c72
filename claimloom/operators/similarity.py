"""An exact edit-distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Joining on segments therefore
finds every pair within distance k, plus a few false positives that are then filtered out.

After removing the shared segment, the two strings are still within distance k, so the step can be
repeated on the remainders. Large groups get more steps, which keeps common segments, such as a
popular first name, from producing a quadratic number of candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs
from claimloom.operators.joins import skew_join
from claimloom.scratch import eager_checkpoint
from claimloom.session import applied

# For each threshold that a group's size exceeds, its candidate pairs must share one more segment.
RESPLIT_THRESHOLDS = (2_000, 200_000)

# Lets a join on keys and signature reuse a partitioning by the keys alone.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_fuzzy_matches(
    texts: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each ``text`` in ``texts`` with every ``match`` in ``reference`` within ``max_distance``.

    Both inputs must have a column ``text`` without duplicates. The result includes the ``distance``.
    """
    single_step_cols = ("text", "1 AS _steps")
    return _join_on_signature(
        texts.selectExpr(*single_step_cols),
        reference.selectExpr(*single_step_cols),
        [],
        max_distance,
    )


def find_fuzzy_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    resplit_thresholds: Sequence[int] = RESPLIT_THRESHOLDS,
) -> DataFrame:
    """Return, per key, every unordered pair of distinct strings within ``max_distance``.

    ``texts`` has the ``keys`` and a column ``text``, without duplicates. The result has the
    ``keys``, ``text``, ``match`` and ``distance``. Small groups are shuffled before being exploded
    into segments. Only large groups have their segments, many times as many rows, shuffled across
    tasks.
    """
    steps_expr = " + ".join(
        ["1", *(f"int(_texts > {threshold})" for threshold in resplit_thresholds)]
    )
    groups = (
        texts.groupBy(*keys)
        .agg(*exprs("count(*) AS _texts"))
        .filter("_texts > 1")
        .selectExpr(*keys, f"{steps_expr} AS _steps")
    )
    with_steps = eager_checkpoint(
        skew_join(texts.selectExpr(*keys, "text"), groups, keys)
    )
    spark = texts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small_groups = with_steps.filter("_steps = 1").repartition(num_partitions, *keys)
    large_groups = with_steps.filter("_steps > 1")
    with applied(spark, _COPARTITION_JOIN_CONF):
        pairs = eager_checkpoint(
            _join_on_signature(
                small_groups, small_groups, keys, max_distance, unordered=True
            )
        )
    max_steps = len(resplit_thresholds) + 1
    return pairs.union(
        _join_on_signature(
            large_groups,
            large_groups,
            keys,
            max_distance,
            steps=max_steps,
            unordered=True,
        )
    )


def _join_on_signature(
    probes: DataFrame,
    index: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    *,
    steps: int = 1,
    unordered: bool = False,
) -> DataFrame:
    """Join on ``_signature``, a hash of the indexed string's length and its extracted segments.

    ``_longer`` is the assumed length of a probe minus the length of its match.
    """
    index = index.selectExpr("*", "0 AS _longer")
    length_diffs = f"sequence({0 if unordered else -max_distance}, least({max_distance}, length(text)))"
    probes = probes.selectExpr("*", f"explode({length_diffs}) AS _longer")
    initial_cols = (
        "*",
        "text AS _rest",
        "bigint(length(text) - _longer) AS _signature",
    )
    index = index.selectExpr(*initial_cols)
    probes = probes.selectExpr(*initial_cols)
    for step in range(1, steps + 1):
        index = _explode_segments(index, keys, max_distance, step, shifted=False)
        probes = _explode_segments(probes, keys, max_distance, step, shifted=True)

    candidates = skew_join(
        probes.selectExpr(*keys, "_signature", "text"),
        index.selectExpr(*keys, "_signature", "text AS match"),
        [*keys, "_signature"],
    )
    if unordered:
        candidates = candidates.filter("length(text) > length(match) OR text < match")
    distance = f"levenshtein(text, match, {max_distance}) AS distance"
    return (
        candidates.selectExpr(*keys, "text", "match", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _explode_segments(
    df: DataFrame, keys: Sequence[str], max_distance: int, step: int, shifted: bool
) -> DataFrame:
    """Explode ``_rest`` into one row per segment and, for probes, per possible shift.

    It suffices to try segment i with at most i edits before it and ``max_distance`` - i after it.
    """
    segment_shifts = ", ".join(
        f"struct({segment} AS _segment, {shift} AS _shift)"
        for segment in range(max_distance + 1)
        for shift in (range(-segment, segment + 1) if shifted else [0])
    )
    length = "(length(_rest) - _longer)"
    start, end = (
        f"int({n} * {length} DIV {max_distance + 1})"
        for n in ("_segment", "(_segment + 1)")
    )
    in_bounds = f"abs(_longer - _shift) <= {max_distance} - _segment AND _from >= 0 AND _to <= length(_rest)"
    signature = "xxhash64(_signature, _segment, substr(_rest, _from + 1, _to - _from))"
    return (
        df.selectExpr(
            "*", f"inline_outer(IF(_steps >= {step}, array({segment_shifts}), NULL))"
        )
        .selectExpr("*", f"{start} + _shift AS _from", f"{end} + _shift AS _to")
        .filter(f"_segment IS NULL OR {in_bounds}")
        .selectExpr(
            *keys,
            "text",
            "_steps",
            "_longer",
            "coalesce(substr(_rest, 1, _from) || substr(_rest, _to + 1), _rest) AS _rest",
            f"{signature} AS _signature",
        )
    )
