"""Diagnosis reports based on the cleaned diagnosis codes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import local_day, week_start
from claimloom.functions.money import sum_amount
from claimloom.functions.sql import exprs
from claimloom.operators.dedupe import top_n_per_key
from claimloom.operators.itemsets import mine_association_rules
from claimloom.operators.joins import skew_join
from claimloom.plans.consultations import get_completed_visits, get_creation_times
from claimloom.plans.feeds import IS_SUCCESSFUL
from claimloom.plans.warehouse import CLAIMS_TABLE, Warehouse
from claimloom.scratch import eager_checkpoint


def top_diagnoses_by_insurer(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, places: int = 10
) -> DataFrame:
    """Rank diagnoses by frequency per insurer and year. A claim counts in full under each code."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    claims = warehouse.table(CLAIMS_TABLE).filter(
        f"insurer IS NOT NULL AND {IS_SUCCESSFUL}"
    )
    agg_exprs = (
        "count(*) AS consultations",
        "count(DISTINCT profile_id) AS patients",
        f"{sum_amount('claim_amount_new')} AS claim_amount",
    )
    code_totals = (
        claims.drop("icdx")
        .join(warehouse.diagnoses(), "consultation_id")
        .groupBy(*exprs("insurer", "year(invoice_date) AS claim_year", "icdx"))
        .agg(*exprs(*agg_exprs))
    )
    top_codes = top_n_per_key(
        code_totals, ["insurer", "claim_year"], ["consultations DESC", "icdx"], places
    )
    return top_codes.selectExpr(
        "insurer", "claim_year", "place", "* EXCEPT (insurer, claim_year, place)"
    )


def diagnosis_association_rules(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 1000),
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules for diagnoses claimed together, with one or two antecedent codes."""
    diagnoses = Warehouse.open(spark, source_dir, store_dir).diagnoses()
    rules = mine_association_rules(
        diagnoses, "consultation_id", "icdx", min_baskets, min_share, min_confidence
    )
    return rules.selectExpr(
        "array_join(given, ',') AS given_codes",
        "implied AS implied_code",
        "* EXCEPT (given, implied)",
    )


def diagnosis_weekly_spikes(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    prior_weeks: int = 8,
    min_cases: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Find weeks in which a diagnosis reaches ``factor`` times its trailing mean of weekly cases.

    The first ``prior_weeks`` weeks of data are excluded, as their lookback window is incomplete.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    weekly_cases = eager_checkpoint(
        warehouse.diagnoses()
        .join(get_creation_times(warehouse.sources["consultation"]), "consultation_id")
        .groupBy("icdx", *exprs(f"{week_start(local_day('created_at'))} AS week_start"))
        .agg(*exprs("count(*) AS cases"))
    )
    lookback_days = 7 * prior_weeks
    lookback_window = f"ORDER BY unix_date(week_start) RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    with_prior_cases = weekly_cases.selectExpr(
        "*",
        f"coalesce(sum(cases) OVER (PARTITION BY icdx {lookback_window}), 0) AS prior_cases",
    )
    first_eligible_week = weekly_cases.selectExpr(
        f"date_add(min(week_start), {lookback_days})"
    ).scalar()
    return with_prior_cases.filter(
        with_prior_cases["week_start"] >= first_eligible_week
    ).filter(
        f"cases >= {min_cases} AND {prior_weeks} * cases >= {factor} * prior_cases"
    )


def care_episodes(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    max_gap_days: int = 7,
) -> DataFrame:
    """Sessionise visits into episodes of care per patient and diagnosis category.

    A gap longer than ``max_gap_days`` starts a new episode. Episodes are assigned on distinct days,
    so a window partition has at most one row per calendar day.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    categories = warehouse.diagnoses().selectExpr(
        "consultation_id", "left(icdx, 3) AS category"
    )
    group_cols = ["patient_profile_id", "category"]
    visits = eager_checkpoint(
        get_completed_visits(warehouse.sources["consultation"])
        .join(categories.distinct(), "consultation_id")
        .selectExpr(*group_cols, "local_day", "doctor_id")
    )
    window_spec = "PARTITION BY patient_profile_id, category ORDER BY local_day"
    is_follow_up = (
        f"datediff(local_day, lag(local_day) OVER ({window_spec})) <= {max_gap_days}"
    )
    episode_days = (
        visits.drop("doctor_id")
        .distinct()
        .selectExpr("*", f"IF({is_follow_up}, 0, 1) AS opens")
        .selectExpr(
            *group_cols,
            "local_day",
            f"int(sum(opens) OVER ({window_spec})) AS episode_no",
        )
    )
    agg_exprs = (
        "min(local_day) AS first_day",
        "max(local_day) AS last_day",
        "count(*) AS consultations",
        "count(DISTINCT doctor_id) AS doctors",
    )
    episode_visits = skew_join(visits, episode_days, [*group_cols, "local_day"])
    return episode_visits.groupBy(*group_cols, "episode_no").agg(*exprs(*agg_exprs))
