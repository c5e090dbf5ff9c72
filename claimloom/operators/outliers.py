"""Outlier scoring relative to a peer group.

Both operators take observations with the non-null columns ``aspect``, ``context`` and ``value``,
and add a ``score`` in standard deviations. An observation's peers are the other rows with the same
aspect and context. The comparison is leave-one-out, so an extreme outlier cannot mask itself by
shifting its own baseline.
"""

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs
from claimloom.operators.joins import skew_join
from claimloom.scratch import eager_checkpoint

# Pseudo-count of aspect-level observations added to each peer group to smooth small contexts.
_PRIOR_WEIGHT = 10
# Variance floors stop near-identical peers from making any deviation look extreme. The surprisal
# floor is high because surprisal barely varies among uniform values, such as office hours.
_LEAST_VARIANCE = 0.01
_LEAST_SURPRISE_VARIANCE = 2.0


def with_deviation_score(observations: DataFrame) -> DataFrame:
    """Add the z-score of a numeric ``value`` relative to its peers."""
    agg_exprs = (
        "count(*) AS n",
        "sum(value) AS total",
        "sum(value * value) AS squares",
    )
    context_stats = eager_checkpoint(
        observations.groupBy("aspect", "context").agg(*exprs(*agg_exprs))
    )
    aspect_stats = context_stats.groupBy("aspect").agg(
        *exprs("sum(total) / sum(n) AS usual", "sum(squares) / sum(n) AS usual_square")
    )
    baselines = skew_join(context_stats, aspect_stats, ["aspect"])

    peer_count = f"(n - 1 + {_PRIOR_WEIGHT})"
    mean = f"(total - value + {_PRIOR_WEIGHT} * usual) / {peer_count}"
    mean_square = (
        f"(squares - value * value + {_PRIOR_WEIGHT} * usual_square) / {peer_count}"
    )
    joined = skew_join(observations, baselines, ["aspect", "context"])
    score = _z_score("value", mean, mean_square, _LEAST_VARIANCE)
    return joined.selectExpr(*observations.columns, score)


def with_rarity_score(observations: DataFrame) -> DataFrame:
    """Add the z-score of a categorical ``value``'s surprisal within its aspect.

    The surprisal is -ln P(value | context). Standardising it makes low- and high-cardinality
    aspects comparable.
    """
    group_cols = ["aspect", "context", "value"]
    value_counts = eager_checkpoint(
        observations.groupBy(*group_cols).agg(*exprs("count(*) AS n"))
    )
    counts = value_counts
    for name, keys in (
        ("in_context", ["context"]),
        ("with_value", ["value"]),
        ("in_aspect", []),
    ):
        totals = value_counts.groupBy("aspect", *keys).agg(*exprs(f"sum(n) AS {name}"))
        counts = skew_join(counts, totals, ["aspect", *keys])
    probability = f"(n - 1 + {_PRIOR_WEIGHT} * with_value / in_aspect) / (in_context - 1 + {_PRIOR_WEIGHT})"
    surprisals = eager_checkpoint(
        counts.selectExpr(*group_cols, "n", f"-ln({probability}) AS surprise")
    )

    moments = surprisals.groupBy("aspect").agg(
        *exprs(
            "sum(n * surprise) / sum(n) AS mean",
            "sum(n * pow(surprise, 2)) / sum(n) AS square",
        )
    )
    score = _z_score("surprise", "mean", "square", _LEAST_SURPRISE_VARIANCE)
    scores = skew_join(surprisals, moments, ["aspect"]).selectExpr(*group_cols, score)
    return skew_join(observations, scores, group_cols)


def _z_score(value: str, mean: str, mean_square: str, min_variance: float) -> str:
    variance = f"greatest({mean_square} - pow({mean}, 2), {min_variance})"
    return f"({value} - {mean}) / sqrt({variance}) AS score"
