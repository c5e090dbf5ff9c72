"""Classifier that predicts whether a patient will return within a given horizon."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs, literal
from claimloom.models.registry import (
    evaluate_classifier,
    build_uniform_classifier,
    load_model,
    save_model,
    with_probability,
)
from claimloom.plans.consultations import get_completed_visits
from claimloom.scratch import eager_checkpoint, checkpoint_and_count
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store

MODEL_NAME = "patient_return_model"

# Aggregates over the ``age`` in days of a patient's past visits.
_FEATURES = {
    "frequency": "ln(count(age))",
    "recency": "ln(min(age))",
    "tenure": "ln(max(age))",
    "last_quarter": "log1p(count_if(age <= 90))",
    "last_year": "log1p(count_if(age <= 365))",
}


def patient_return_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each existing patient's probability of a visit within ``horizon_days`` of ``as_of``.

    The result includes the actual outcome. The model is trained on a snapshot from one horizon
    earlier, so all training labels are known by ``as_of``.
    """
    store = Store(spark, store_dir)
    visits = get_completed_visits(SourceFolder(spark, source_dir)["consultation"])
    visits = eager_checkpoint(visits.selectExpr("patient_profile_id", "local_day"))
    train_df = build_patient_features(
        visits, as_of - timedelta(horizon_days), horizon_days
    )
    save_model(store, MODEL_NAME, train(train_df))

    patients = build_patient_features(visits, as_of, horizon_days)
    scored = with_probability(load_model(store, MODEL_NAME), patients, "return_chance")
    scored = eager_checkpoint(scored.drop(*_FEATURES))
    store[f"{MODEL_NAME}_quality"].replace(
        evaluate_classifier(scored, "returned", "return_chance")
    )
    return scored


def build_patient_features(
    visits: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build per-patient features from visits before ``as_of``, and the ``returned`` label.

    Patients with no visits before ``as_of`` are excluded.
    """
    days_ago = f"datediff({literal(as_of)}, local_day)"
    visit_ages = visits.selectExpr(
        "patient_profile_id",
        f"IF({days_ago} > 0, {days_ago}, NULL) AS age",
        f"int({days_ago} BETWEEN {1 - horizon_days} AND 0) AS in_horizon",
    )
    agg_exprs = (
        "count(age) AS past_visits",
        "min(age) AS days_since_last",
        "max(in_horizon) AS returned",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    return (
        visit_ages.groupBy("patient_profile_id")
        .agg(*exprs(*agg_exprs))
        .filter("past_visits > 0")
    )


def train(patients: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of ``build_patient_features``."""
    train_df, row_count = checkpoint_and_count(patients)
    if row_count == 0:
        return build_uniform_classifier()
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(
        labelCol="returned", regParam=1 / row_count, maxIter=15
    )
    return Pipeline(stages=[assembler, regression]).fit(train_df)
