"""Service usage reports by consultation, patient and employer."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import calendar_months_between, local_day, month_start
from claimloom.functions.sql import exprs
from claimloom.operators.dedupe import latest_per_key
from claimloom.operators.joins import lookup_join, skew_join
from claimloom.operators.rolling import count_active_members
from claimloom.operators.running import collapse_into_periods
from claimloom.plans.consultations import (
    COMPLETED,
    get_completed_visits,
    get_current_versions,
    with_member_code,
)
from claimloom.plans.warehouse import OVERVIEW_TABLE, Warehouse
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store

_LOCAL_MONTH = f"{month_start(local_day('created_at'))} AS local_month"

# Funnel stages after "started", in order. Each condition applies on top of the previous stage's.
_FUNNEL_STAGES = {
    "completed": COMPLETED,
    "prescribed": "rx_flag = 1",
    "ordered": "order_flag = 1",
    "claimed": "success_flag = 1",
}


def consultation_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each consultation's status periods for point-in-time lookups."""
    versions = SourceFolder(spark, source_dir)["consultation"].selectExpr(
        "id AS consultation_id", "updated_at", "ingest_date", "consultation_status"
    )
    deduplicated = latest_per_key(
        versions, ["consultation_id", "updated_at"], ["ingest_date"]
    )
    return collapse_into_periods(
        deduplicated, ["consultation_id"], "updated_at", "consultation_status"
    )


def consultation_funnel(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count completed, prescribed, ordered and claimed consultations per month and type."""
    conditions, stage_counts = [], []
    for stage, condition in _FUNNEL_STAGES.items():
        conditions.append(condition)
        stage_counts.append(f"count_if({' AND '.join(conditions)}) AS {stage}")
    return (
        Warehouse.open(spark, source_dir, store_dir)
        .table(OVERVIEW_TABLE)
        .groupBy(*exprs(_LOCAL_MONTH), "consultation_type")
        .agg(*exprs("count(*) AS started", *stage_counts))
        .selectExpr("*", "try_divide(ordered, prescribed) AS order_rate")
    )


def corporate_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each employer's covered cards and how many were used for a completed consultation."""
    sources = SourceFolder(spark, source_dir)
    plans = sources["assigned_plan"].selectExpr(
        "id AS assigned_plan_id", "corporate_id"
    )
    members = sources["insured_member"].filter("member_code <> ''")
    member_plans = skew_join(members, plans, ["assigned_plan_id"])
    cards = member_plans.selectExpr("corporate_id", "member_code").distinct()
    use_counts = (
        with_member_code(
            get_current_versions(sources["consultation"]).filter(COMPLETED)
        )
        .groupBy("member_code")
        .agg(*exprs("count(*) AS uses"))
    )
    agg_exprs = (
        "count(*) AS covered_cards",
        "count(uses) AS active_cards",
        "sum(uses) AS consultations",
    )
    usage = (
        lookup_join(cards, use_counts, ["member_code"])
        .groupBy("corporate_id")
        .agg(*exprs(*agg_exprs))
    )
    return (
        sources["org_unit"]
        .filter("kind = 'corporate'")
        .selectExpr("id AS corporate_id", "name AS corporate_name")
        .join(usage, "corporate_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(active_cards, covered_cards) AS utilisation")
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly patient retention, with cohorts by month of first completed consultation."""
    visits = get_completed_visits(SourceFolder(spark, source_dir)["consultation"])
    cohort_counts = (
        visits.selectExpr("patient_profile_id", f"{month_start('local_day')} AS month")
        .distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY patient_profile_id) AS cohort_month"
        )
        .selectExpr(
            "cohort_month",
            f"{calendar_months_between('cohort_month', 'month')} AS months_since",
        )
        .groupBy("cohort_month", "months_since")
        .agg(*exprs("count(*) AS patients"))
    )
    with_cohort_size = cohort_counts.selectExpr(
        "*", "max(patients) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return with_cohort_size.selectExpr("*", "patients / cohort_size AS retention")


def rolling_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active patient counts for every calendar day."""
    visits = get_completed_visits(SourceFolder(spark, source_dir)["consultation"])
    return count_active_members(
        eager_checkpoint(visits.selectExpr("patient_profile_id", "local_day")),
        member="patient_profile_id",
        day="local_day",
        spans={"active_1d": 1, "active_7d": 7, "active_30d": 30},
        newcomers="new_patients",
    )


def approx_distinct_patients(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct patients per department and month, per department, and per month.

    One HyperLogLog sketch of 2 ** ``precision`` registers per department and month is stored as
    ``patient_sketches``. Subtotals have a null in the rolled-up column and are computed by merging
    those sketches alone, which also works for any other period.
    """
    sketches = (
        SourceFolder(spark, source_dir)["consultation"]
        .filter("patient_profile_id IS NOT NULL AND department_id IS NOT NULL")
        .groupBy("department_id", *exprs(_LOCAL_MONTH))
        .agg(*exprs(f"hll_sketch_agg(patient_profile_id, {precision}) AS sketch"))
    )
    group_cols = ["department_id", "local_month"]
    return (
        Store(spark, store_dir)
        .publish("patient_sketches", sketches)
        .groupingSets([group_cols, group_cols[:1], group_cols[1:]], *group_cols)
        .agg(*exprs("hll_sketch_estimate(hll_union_agg(sketch)) AS patients"))
    )
