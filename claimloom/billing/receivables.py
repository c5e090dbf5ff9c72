"""Receivables reports: approved versus invoiced amounts, ageing and billing lag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.billing.feeds import read_billing_feeds, read_invoice_lines
from claimloom.functions.dates import calendar_months_between, local_day, month_start
from claimloom.functions.money import cast_money, sum_amount
from claimloom.functions.sql import exprs, literal
from claimloom.functions.text import trim_upper
from claimloom.operators.joins import anti_join, skew_join
from claimloom.operators.quantiles import approximate_quantiles
from claimloom.plans.consultations import get_creation_times
from claimloom.plans.feeds import (
    BILLED_AMOUNT,
    IS_INVOICE_LINE,
    IS_SUCCESSFUL,
    LEGACY_CUTOFF,
)
from claimloom.sources.catalog import SourceFolder


def reconciliation_status(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Compare each consultation's successful discharge total with its invoiced total."""
    feed_rows = (
        read_billing_feeds(SourceFolder(spark, source_dir), legacy_cutoff)
        .selectExpr("*", f"{IS_INVOICE_LINE} AS billed")
        .filter(f"consultation_id IS NOT NULL AND (billed OR {IS_SUCCESSFUL})")
    )
    consultation_totals = feed_rows.groupBy("consultation_id").agg(
        *exprs(
            "count_if(NOT billed) AS discharges",
            "count_if(billed) AS invoice_lines",
            f"{sum_amount('amount', 'NOT billed')} AS approved",
            f"{sum_amount('amount', 'billed')} AS invoiced",
            f"{sum_amount('IF(billed, amount, -amount)')} AS difference",
        )
    )
    outcome_expr = """CASE WHEN invoice_lines = 0 THEN 'not_invoiced'
                      WHEN discharges = 0 THEN 'not_approved'
                      WHEN difference > 0 THEN 'over'
                      WHEN difference < 0 THEN 'under'
                      ELSE 'equal' END"""
    return consultation_totals.selectExpr("*", f"{outcome_expr} AS outcome")


def unbilled_ageing(
    spark: SparkSession,
    source_dir: str,
    report_date: date = date(2024, 10, 1),
    legacy_cutoff: date = LEGACY_CUTOFF,
) -> DataFrame:
    """Sum approved amounts not yet invoiced as of ``report_date``, per payer and age band."""
    sources = SourceFolder(spark, source_dir)
    as_of_date = literal(report_date)
    approved = read_billing_feeds(sources, legacy_cutoff, ["discharge"]).filter(
        f"consultation_id IS NOT NULL AND {IS_SUCCESSFUL} "
        f"AND (consultation_date IS NULL OR consultation_date <= {as_of_date})"
    )
    lines = read_invoice_lines(sources, legacy_cutoff)
    billed = lines.filter(f"invoice_date IS NULL OR invoice_date <= {as_of_date}")
    age_days = f"datediff({as_of_date}, consultation_date)"
    band_expr = f"""CASE WHEN {age_days} <= 30 THEN '0-30'
                    WHEN {age_days} <= 90 THEN '31-90'
                    WHEN {age_days} <= 365 THEN '91-365'
                    WHEN {age_days} > 365 THEN 'over 365'
                    ELSE 'undated' END"""
    return (
        anti_join(approved, billed, ["consultation_id"])
        .groupBy(
            *exprs(f"{trim_upper('payor_name')} AS payer", f"{band_expr} AS age_band")
        )
        .agg(*exprs("count(*) AS discharges", f"{sum_amount('amount')} AS amount"))
    )


def billing_lag_triangle(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Aggregate invoiced amounts by service month and billing lag in months, for accruals."""
    sources = SourceFolder(spark, source_dir)
    service_months = get_creation_times(sources["consultation"]).selectExpr(
        "consultation_id", f"{month_start(local_day('created_at'))} AS service_month"
    )
    lag_totals = (
        skew_join(
            read_invoice_lines(sources, legacy_cutoff),
            service_months,
            ["consultation_id"],
        )
        .selectExpr(
            "*",
            f"{calendar_months_between('service_month', 'invoice_date')} AS lag_months",
        )
        .filter("lag_months >= 0")
        .groupBy("service_month", "lag_months")
        .agg(*exprs("count(*) AS invoice_lines", f"{sum_amount('amount')} AS amount"))
    )
    running_total = cast_money(
        "sum(amount) OVER (PARTITION BY service_month ORDER BY lag_months)"
    )
    return lag_totals.selectExpr("*", f"{running_total} AS cumulative_amount")


def approx_claim_percentiles(
    spark: SparkSession, source_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive invoiced amounts per payer and year.

    Each estimate is an observed amount with a relative rank error of at most about
    1 / ``accuracy``.
    """
    lines = SourceFolder(spark, source_dir)["invoice_line"].distinct()
    charges = lines.selectExpr(
        f"{trim_upper('payor')} AS payer",
        "year(invoice_date) AS invoice_year",
        f"{BILLED_AMOUNT} AS amount",
    ).filter("amount > 0")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    keys = ["payer", "invoice_year"]
    return approximate_quantiles(
        charges, keys, "amount", quantiles, "invoice_lines", accuracy
    )
