"""Anomaly scoring for claims, to catch outliers that rule-based checks miss."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import local_day, local_hour
from claimloom.functions.sql import exprs
from claimloom.operators.outliers import with_deviation_score, with_rarity_score
from claimloom.plans.flags import IS_FLAGGED
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint

CLAIM_COLUMNS = (
    "created_at",
    "doctor_id",
    "doctor_dpt_name",
    "insurer",
    "invoice_date",
    "claim_amount_new",
)

_LOG_AMOUNT = "ln(claim_amount_new)"
_LOG_DELAY = f"log1p(greatest(datediff(invoice_date, {local_day('created_at')}), 0))"

# Feature name -> (value expression, column that defines the claim's peer group).
_NUMERIC_FEATURES = {
    "amount": (_LOG_AMOUNT, "icdx"),
    "doctor": (_LOG_AMOUNT, "doctor_id"),
    "delay": (_LOG_DELAY, "insurer"),
}
_CATEGORICAL_FEATURES = {
    "diagnosis": ("icdx", "doctor_dpt_name"),
    "hour": (f"string({local_hour('created_at')} DIV 3)", "doctor_id"),
}
_FEATURE_NAMES = (*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)


def claim_anomaly_scores(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute anomaly scores for each successful claim.

    High-scoring claims that are not already ``flagged`` are candidates for review.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    claims = warehouse.screened_claims(*CLAIM_COLUMNS)
    flags = claims.selectExpr(
        "consultation_id", "claim_amount_new", f"{IS_FLAGGED} AS flagged"
    )
    return flags.join(score_anomalies(claims, warehouse.diagnoses()), "consultation_id")


def score_anomalies(claims: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each claim's per-feature scores, combined ``anomaly_score`` and ``main_reason``.

    The features are amount by diagnosis, amount by doctor, billing delay by insurer, diagnosis by
    department, and hour by doctor. Each score is in standard deviations above the peer group's
    baseline, floored at 0. A claim with several diagnoses gets the lowest score for each feature.
    """
    base = claims.selectExpr("consultation_id", *CLAIM_COLUMNS)
    enriched = eager_checkpoint(base.join(diagnoses, "consultation_id", "left"))
    deviation = with_deviation_score(
        _unpivot_features(enriched, _NUMERIC_FEATURES)
    ).drop("value")
    rarity = with_rarity_score(_unpivot_features(enriched, _CATEGORICAL_FEATURES)).drop(
        "value"
    )

    score_exprs = (
        f"greatest(min(score) FILTER (WHERE aspect = '{name}'), 0D) AS {name}_score"
        for name in _FEATURE_NAMES
    )
    sum_squares = " + ".join(f"pow({name}_score, 2)" for name in _FEATURE_NAMES)
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in _FEATURE_NAMES
    )
    return (
        deviation.unionByName(rarity)
        .groupBy("consultation_id")
        .agg(*exprs(*score_exprs))
        .selectExpr(
            "consultation_id",
            f"sqrt({sum_squares}) AS anomaly_score",
            f"IF({sum_squares} > 0, greatest({score_structs}).name, 'none') AS main_reason",
            "* EXCEPT (consultation_id)",
        )
    )


def _unpivot_features(
    claims: DataFrame, features: Mapping[str, tuple[str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', coalesce(string({context}), ''), {value}"
        for name, (value, context) in features.items()
    )
    stack_expr = f"stack({len(features)}, {stack_args}) AS (aspect, context, value)"
    return claims.selectExpr("consultation_id", stack_expr).filter("value IS NOT NULL")
