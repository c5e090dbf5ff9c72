"""Reports on claims flagged by the three abuse rules."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import month_start
from claimloom.functions.money import sum_amount
from claimloom.functions.sql import exprs
from claimloom.operators.dedupe import top_n_per_key
from claimloom.operators.joins import skew_join
from claimloom.operators.sampling import stratified_hash_sample
from claimloom.plans.flags import (
    FLAG_COLUMNS,
    IS_FLAGGED,
    REPEAT_DIAGNOSIS_FLAG,
    REPEAT_PRESCRIPTION_FLAG,
    SAME_DAY_FLAG,
)
from claimloom.plans.warehouse import Warehouse


def flag_rates_by_insurer(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count successful claims flagged by each rule, with total amounts, per insurer and month."""
    claims = Warehouse.open(spark, source_dir, store_dir).screened_claims(
        "insurer", "invoice_date", "claim_amount_new"
    )
    by_month = claims.groupBy(
        "insurer", *exprs(f"{month_start('invoice_date')} AS claim_month")
    )
    return by_month.agg(
        *exprs(
            "count(*) AS claims",
            f"count({SAME_DAY_FLAG}) AS same_day",
            f"count({REPEAT_PRESCRIPTION_FLAG}) AS repeat_prescription",
            f"count({REPEAT_DIAGNOSIS_FLAG}) AS repeat_diagnosis",
            f"count_if({IS_FLAGGED}) AS flagged",
            f"count_if({IS_FLAGGED}) / count(*) AS flagged_share",
            f"{sum_amount('claim_amount_new')} AS claim_amount",
            f"{sum_amount('claim_amount_new', IS_FLAGGED)} AS flagged_amount",
        )
    )


def patient_watchlist(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, places: int = 20
) -> DataFrame:
    """Return each insurer's top patients by flagged claim amount."""
    claims = Warehouse.open(spark, source_dir, store_dir).screened_claims(
        "insurer", "profile_id", "invoice_date", "claim_amount_new"
    )
    rules_hit_expr = " + ".join(f"coalesce(max({flag}), 0)" for flag in FLAG_COLUMNS)
    patient_totals = (
        claims.filter(f"insurer IS NOT NULL AND {IS_FLAGGED}")
        .groupBy("insurer", "profile_id")
        .agg(
            *exprs(
                "count(*) AS flagged_claims",
                f"{sum_amount('claim_amount_new')} AS flagged_amount",
                f"{rules_hit_expr} AS rules_hit",
                "min(invoice_date) AS first_date",
                "max(invoice_date) AS last_date",
            )
        )
    )
    order_by = ["flagged_amount DESC", "flagged_claims DESC", "profile_id"]
    top_patients = top_n_per_key(patient_totals, ["insurer"], order_by, places)
    return top_patients.selectExpr("insurer", "place", "* EXCEPT (insurer, place)")


def doctor_flag_outliers(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute a z-score for each doctor's flagged claims against their department peers' rate."""
    claims = Warehouse.open(spark, source_dir, store_dir).screened_claims(
        "doctor_id", "doctor_dpt_name"
    )
    doctor_totals = (
        claims.filter("doctor_id IS NOT NULL AND doctor_dpt_name IS NOT NULL")
        .groupBy("doctor_id", "doctor_dpt_name")
        .agg(*exprs("count(*) AS claims", f"count_if({IS_FLAGGED}) AS flagged"))
    )
    department_totals = doctor_totals.groupBy("doctor_dpt_name").agg(
        *exprs("sum(claims) AS all_claims", "sum(flagged) AS all_flagged")
    )
    with_peer_rate = skew_join(
        doctor_totals, department_totals, ["doctor_dpt_name"]
    ).selectExpr(
        "doctor_id",
        "doctor_dpt_name",
        "claims",
        "flagged",
        "try_divide(all_flagged - flagged, all_claims - claims) AS peer_rate",
    )
    stddev = "sqrt(claims * peer_rate * (1 - peer_rate))"
    z_score = f"try_divide(flagged - claims * peer_rate, {stddev})"
    return with_peer_rate.selectExpr("*", f"{z_score} AS z_score")


def audit_sample(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    flagged_percent: int = 10,
    other_percent: int = 1,
) -> DataFrame:
    """Sample successful claims for manual audit, stratified by insurer and flagged status.

    The claims with the smallest SHA-256 of ``audit:<consultation_id>`` are selected, so an external
    auditor can reproduce the sample. ``weight`` is the number of claims each row represents.
    """
    claims = Warehouse.open(spark, source_dir, store_dir).screened_claims(
        "insurer", "claim_amount_new"
    )
    claims = claims.selectExpr(
        "consultation_id", "insurer", f"{IS_FLAGGED} AS flagged", "claim_amount_new"
    )
    sample = stratified_hash_sample(
        claims,
        strata=["insurer", "flagged"],
        digest="sha2('audit:' || string(consultation_id), 256)",
        quota=f"(stratum_size * IF(flagged, {flagged_percent}, {other_percent}) + 99) DIV 100",
    )
    return sample.selectExpr(
        *claims.columns, "stratum_size", "stratum_size / drawn AS weight"
    )
