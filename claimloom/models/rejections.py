"""Classifier for insurer rejections, so high-risk invoice lines can be fixed before submission."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import literal
from claimloom.functions.text import trim_lower
from claimloom.models.registry import (
    evaluate_classifier,
    build_uniform_classifier,
    load_model,
    save_model,
    with_probability,
)
from claimloom.plans.feeds import INVOICE_STATUS, IS_APPROVED, IS_REJECTED
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint, checkpoint_and_count

MODEL = "invoice_rejection_model"

_FEATURES = {
    "payer": f"coalesce({trim_lower('coalesce(payor_name, insurance_name)')}, '')",
    "approved": f"IF({IS_APPROVED}, 1, 0)",
    "undecided": "int(status_discharge IS NULL)",
    "uncoded": "IF(icdx RLIKE '[A-Za-z][0-9]', 0, 1)",
    "has_medicine": "IF(invoice_rx_fee > 0, 1, 0)",
    "medicine_unordered": "IF(invoice_rx_fee > 0, IF(invoice_order_id RLIKE '[0-9]', 0, 1), 0)",
    "medicine_fee": "log1p(greatest(invoice_rx_fee, 0))",
    "consultation_fee": "log1p(greatest(invoice_consult_fee, 0))",
    "medicine_overbilled": "IF(invoice_rx_fee > rx_approved_price, 1, 0)",
    "consultation_overbilled": "IF(invoice_consult_fee > consult_approved_price, 1, 0)",
    "billing_delay": "log1p(greatest(datediff(invoice_date, consultation_date), 0))",
}


def invoice_rejection_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    train_before: date = date(2024, 4, 1),
) -> DataFrame:
    """Train on settled claims billed before ``train_before``; predict ``risk`` for later ones."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    settled = eager_checkpoint(
        warehouse.latest_claims()
        .filter(f"{INVOICE_STATUS} IN ('PAID', 'REJECTED')")
        .selectExpr("*", f"int({IS_REJECTED}) AS rejected")
    )
    is_train = f"invoice_date < {literal(train_before)}"
    save_model(warehouse.store, MODEL, train(settled.filter(is_train)))

    scored = with_rejection_risk(
        load_model(warehouse.store, MODEL), settled.filter(f"NOT {is_train}")
    )
    scored = eager_checkpoint(scored.selectExpr("consultation_id", "rejected", "risk"))
    warehouse.store[f"{MODEL}_quality"].replace(
        evaluate_classifier(scored, "rejected", "risk")
    )
    return scored


def train(claims: DataFrame) -> PipelineModel:
    """Fit a logistic regression on claims, using ``rejected`` as the label.

    Payers are feature-hashed, so new spellings need no vocabulary. ``regParam`` scales inversely
    with the row count: rare payers shrink towards the mean while frequent ones keep their own rate.
    """
    train_df, row_count = checkpoint_and_count(
        _with_features(claims).select("rejected", *_FEATURES)
    )
    if row_count == 0:
        return build_uniform_classifier()
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**13
    )
    regression = LogisticRegression(
        labelCol="rejected", regParam=1 / row_count, standardization=False, maxIter=20
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def with_rejection_risk(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add ``risk``, each claim's predicted probability of rejection."""
    return with_probability(model, _with_features(claims), "risk").drop(*_FEATURES)


def _with_features(claims: DataFrame) -> DataFrame:
    return claims.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )
