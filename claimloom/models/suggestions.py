"""Diagnosis code suggestions, to help staff fill in consultations that have none.

The model is a lookup table of the most frequent code and its confidence for each context: patient
and department, patient, department, and global. The highest-confidence match is suggested.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import utc_day
from claimloom.functions.sql import exprs, literal
from claimloom.operators.dedupe import min_per_key
from claimloom.operators.joins import lookup_join
from claimloom.plans.consultations import COMPLETED, get_current_versions
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint

MODEL_NAME = "diagnosis_suggestion_model"

_PATIENT_CONTEXT = "'patient ' || string(patient_profile_id)"
_DEPARTMENT_CONTEXT = "'department ' || string(department_id)"
_GLOBAL_CONTEXT = "'service'"
_PATIENT_DEPARTMENT_CONTEXT = f"{_PATIENT_CONTEXT} || ' in ' || {_DEPARTMENT_CONTEXT}"
_CONTEXTS = f"array_compact(array({_PATIENT_DEPARTMENT_CONTEXT}, {_PATIENT_CONTEXT}, {_DEPARTMENT_CONTEXT}, {_GLOBAL_CONTEXT}))"

# Pseudo-count of visits with other codes, added to each context when computing its confidence.
_SMOOTHING = 2


def missing_diagnosis_suggestion(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    train_before: date = date(2024, 4, 1),
) -> DataFrame:
    """Suggest a code for each completed consultation that is uncoded or after the training period.

    The ``coded`` consultations from ``train_before`` onwards are the holdout set for accuracy.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    visits = eager_checkpoint(
        get_current_versions(warehouse.sources["consultation"])
        .filter(COMPLETED)
        .selectExpr(
            "consultation_id", "patient_profile_id", "department_id", "created_at"
        )
        .join(warehouse.diagnosis_sets(), "consultation_id", "left")
    )
    is_train = (
        f"(codes IS NOT NULL AND {utc_day('created_at')} < {literal(train_before)})"
    )
    model = warehouse.store.publish(MODEL_NAME, train(visits.filter(is_train)))

    suggestions = eager_checkpoint(
        with_suggestion(model, visits.filter(f"NOT {is_train}"))
    )
    warehouse.store[f"{MODEL_NAME}_quality"].replace(_quality(suggestions, model))
    return suggestions.selectExpr(
        "consultation_id", "codes IS NOT NULL AS coded", "suggested_icdx"
    )


def train(visits: DataFrame) -> DataFrame:
    """Return the most frequent code per ``context``, with its smoothed frequency as ``trust``."""
    code_counts = (
        visits.selectExpr(f"explode({_CONTEXTS}) AS context", "codes")
        .selectExpr("context", "posexplode(codes) AS (place, icdx)")
        .groupBy("context", "icdx")
        .agg(*exprs("-count(*) AS rank", "count_if(place = 0) AS visits"))
    )
    top_codes = min_per_key(
        code_counts, ["context"], ["rank", "icdx"], "sum(visits) AS visits"
    )
    return top_codes.selectExpr(
        "context", "icdx", f"-rank / (visits + {_SMOOTHING}) AS trust"
    )


def with_suggestion(model: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``suggested_icdx``. Requires the consultation, patient and department id columns."""
    contexts = visits.selectExpr("consultation_id", f"explode({_CONTEXTS}) AS context")
    best_matches = (
        lookup_join(contexts, model, ["context"])
        .groupBy("consultation_id")
        .agg(*exprs("max(struct(trust, icdx)).icdx AS suggested_icdx"))
    )
    return visits.join(best_matches, "consultation_id")


def _quality(suggestions: DataFrame, model: DataFrame) -> DataFrame:
    baseline_code = (
        model.filter(f"context = {_GLOBAL_CONTEXT}").selectExpr("max(icdx)").scalar()
    )
    return (
        suggestions.filter("codes IS NOT NULL")
        .withColumn("commonest", baseline_code)
        .selectExpr(
            "count(*) AS held_out_rows",
            "count_if(array_contains(codes, suggested_icdx)) AS hits",
            "count_if(array_contains(codes, commonest)) AS hits_of_commonest_code",
        )
    )
