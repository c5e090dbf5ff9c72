"""Per-insurer reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from claimloom.billing.feeds import read_billing_feeds
from claimloom.functions.dates import month_start
from claimloom.functions.money import sum_fees, sum_amount
from claimloom.functions.sql import exprs
from claimloom.operators.joins import lookup_join
from claimloom.plans.claims import EMPLOYER
from claimloom.plans.feeds import (
    APPROVED_AMOUNT,
    INVOICE_STATUS,
    IS_APPROVED,
    IS_INVOICE_LINE,
    IS_REJECTED,
    LEGACY_CUTOFF,
)
from claimloom.plans.insurers import AGGREGATORS, with_insurer
from claimloom.plans.warehouse import CLAIMS_TABLE, Warehouse
from claimloom.scratch import spill_to_parquet
from claimloom.sources.catalog import SourceFolder


def claims_rollup(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up insured consultations, patients and claim amounts by insurer, employer and month.

    ``depth`` is the number of those three columns that a row is grouped by. It distinguishes a
    subtotal from a group whose insurer or employer is null.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    claims = warehouse.table(CLAIMS_TABLE).filter("is_b2b_trx_new = 1")
    group_cols = ["insurer", "employer", "claim_month"]
    enriched_claims = claims.selectExpr(
        "*", f"{EMPLOYER} AS employer", f"{month_start('invoice_date')} AS claim_month"
    )
    totals = enriched_claims.rollup(*group_cols).agg(
        *exprs(
            f"{len(group_cols)} - bit_count(grouping_id()) AS depth",
            "count(*) AS consultations",
            "count(DISTINCT profile_id) AS patients",
            f"{sum_amount('claim_amount_new')} AS claim_amount",
        )
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def insurer_scorecard(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Compute claim approval and invoice payment metrics per insurer and quarter.

    Each distinct decision and invoice line counts once, in its own quarter and for the insurer it
    names, so a rejection still counts after the line is rebilled. A line sent to an aggregator is
    attributed to the alphabetically first insurer among its consultation's discharges.
    """
    sources = SourceFolder(spark, source_dir)
    feeds = read_billing_feeds(sources, legacy_cutoff).selectExpr(
        "* EXCEPT (payor_name)",
        "coalesce(payor, payor_name) AS payor_name",
        "string(NULL) AS insurance_name",
        "string(NULL) AS payor_code",
        "trunc(coalesce(invoice_date, consultation_date), 'QUARTER') AS quarter_start",
    )
    records = spill_to_parquet(
        with_insurer(feeds.filter("NOT is_copy"), sources["insurer_alias"], ())
    )
    decisions = records.filter(f"NOT {IS_INVOICE_LINE} AND insurer <> ''").groupBy(
        "consultation_id"
    )
    records = lookup_join(
        records, decisions.agg(*exprs("min(insurer) AS decider")), ["consultation_id"]
    )
    is_aggregator = col("insurer").isin(*AGGREGATORS)
    resolved = records.withColumn(
        "insurer", coalesce(when(is_aggregator, records["decider"]), "insurer")
    )
    agg_exprs = (
        "count(status_discharge) AS decided",
        f"count_if({IS_APPROVED}) AS successful",
        f"{sum_amount(sum_fees('rx_fee_ops_admin', 'consult_fee_ops'))} AS asked_amount",
        f"{sum_amount(APPROVED_AMOUNT, IS_APPROVED)} AS approved_amount",
        f"count_if({INVOICE_STATUS} = 'PAID') AS paid",
        f"count_if({IS_REJECTED}) AS rejected",
    )
    by_quarter = resolved.filter("insurer <> ''").groupBy("insurer", "quarter_start")
    return by_quarter.agg(*exprs(*agg_exprs)).selectExpr(
        "*",
        "try_divide(successful, decided) AS success_rate",
        "try_divide(double(approved_amount), asked_amount) AS approved_share",
        "try_divide(rejected, paid + rejected) AS rejection_rate",
    )
