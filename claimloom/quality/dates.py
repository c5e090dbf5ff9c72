"""Data quality checks for invalid dates in the claim feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import local_day
from claimloom.operators.joins import skew_join
from claimloom.plans.consultations import get_creation_times
from claimloom.plans.feeds import LEGACY_CUTOFF, rebase_feeds
from claimloom.sources.catalog import SourceFolder


def mistyped_claim_dates(
    spark: SparkSession,
    source_dir: str,
    longest_delay_days: int = 120,
    legacy_cutoff: date = LEGACY_CUTOFF,
) -> DataFrame:
    """Return feed dates that precede their consultation, with the likely error type in ``slip``.

    An empty spreadsheet cell becomes 1970-01-01 and cannot be corrected. If adding up to 99 whole
    years puts a date within ``longest_delay_days`` after the visit, it is classified as having the
    wrong year and the shifted date is returned as ``proposed_date``.
    """
    sources = SourceFolder(spark, source_dir)
    feed_dates_df = rebase_feeds(sources, legacy_cutoff).selectExpr(
        "feed",
        "consultation_id",
        "coalesce(consultation_date, invoice_date) AS stated_date",
    )
    visits_df = get_creation_times(sources["consultation"]).selectExpr(
        "consultation_id", f"{local_day('created_at')} AS visit_day"
    )
    same_year_date = (
        "add_months(stated_date, 12 * (year(visit_day) - year(stated_date)))"
    )
    shifted_date = f"IF({same_year_date} >= visit_day, {same_year_date}, add_months({same_year_date}, 12))"
    error_type = f"""CASE WHEN unix_date(stated_date) = 0 THEN 'empty_cell'
                    WHEN year({shifted_date}) - year(stated_date) >= 100 THEN 'other'
                    WHEN datediff({shifted_date}, visit_day) <= {longest_delay_days} THEN 'wrong_year'
                    ELSE 'other' END"""
    return (
        skew_join(feed_dates_df, visits_df, ["consultation_id"])
        .filter("stated_date < visit_day")
        .distinct()
        .selectExpr("*", f"{error_type} AS slip")
        .selectExpr(
            "*", f"IF(slip = 'wrong_year', {shifted_date}, NULL) AS proposed_date"
        )
    )
