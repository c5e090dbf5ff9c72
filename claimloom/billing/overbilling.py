"""Overbilling checks: duplicate charges, undelivered medicine and incomplete consultations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.billing.feeds import get_consultation_ids, read_invoice_lines
from claimloom.functions.dates import local_day
from claimloom.functions.money import cast_money, sum_amount
from claimloom.functions.sql import exprs
from claimloom.functions.text import trim_upper
from claimloom.operators.asof import asof_join
from claimloom.operators.dedupe import latest_per_key
from claimloom.operators.joins import lookup_join, skew_join
from claimloom.plans.consultations import count_prescriptions
from claimloom.plans.feeds import IS_REJECTED, LEGACY_CUTOFF
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder, Tables


def duplicate_billing(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Find consultations charged more than once, with the excess net of credit notes.

    Rejected lines are excluded, since rebilling them is expected.
    """
    lines = read_invoice_lines(SourceFolder(spark, source_dir), legacy_cutoff)
    valid_lines = lines.filter(f"consultation_id IS NOT NULL AND NOT {IS_REJECTED}")
    consultation_totals = valid_lines.groupBy("consultation_id").agg(
        *exprs(
            "count_if(amount > 0) AS charges",
            "count(DISTINCT IF(amount > 0, invoice, NULL)) AS invoices",
            "max(amount) AS largest_charge",
            f"{sum_amount('amount')} AS net_amount",
            f"{cast_money('greatest(sum(amount) - max(amount), 0)')} AS excess",
        )
    )
    return consultation_totals.filter("charges > 1")


def undelivered_medicine_billed(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find latest invoice lines that bill for medicine not prescribed, ordered or delivered."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    sources = warehouse.sources
    medicine_charges = (
        warehouse.latest_claims()
        .filter("invoice_rx_fee > 0")
        .selectExpr("consultation_id", "invoice_id", "invoice_rx_fee")
        .join(get_consultation_ids(sources).distinct(), "consultation_id", "semi")
        .join(count_prescriptions(sources["prescription"]), "consultation_id", "left")
        .join(_count_orders(sources), "consultation_id", "left")
        .fillna(0, ["prescriptions", "placed_orders", "delivered_orders"])
    )
    finding_expr = """CASE WHEN prescriptions = 0 THEN 'not_prescribed'
                      WHEN placed_orders = 0 THEN 'not_ordered'
                      WHEN delivered_orders = 0 THEN 'not_delivered' END"""
    return medicine_charges.selectExpr("*", f"{finding_expr} AS finding").filter(
        "finding IS NOT NULL"
    )


def billed_while_not_completed(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Find non-rejected charges for consultations not completed at the end of the invoice date.

    The status is looked up in the load history as of that date, so a later refund does not flag the
    charge. ``finding`` is 'not_started' if the charge predates the consultation's first day,
    'status_unknown' if it is undated or there is no status as of its date, else 'not_completed'.
    Charges that match no consultation are reported by ``orphan_claims`` instead.
    """
    sources = SourceFolder(spark, source_dir)
    versions = sources["consultation"].selectExpr(
        "id AS consultation_id",
        f"{local_day('updated_at')} AS invoice_date",
        "updated_at",
        "ingest_date",
        "upper(consultation_status) AS status_when_billed",
    )
    order_cols = ["updated_at", "ingest_date"]
    daily_status = latest_per_key(
        versions, ["consultation_id", "invoice_date"], order_cols
    ).drop(*order_cols)
    charges = (
        read_invoice_lines(sources, legacy_cutoff)
        .filter(f"amount > 0 AND NOT {IS_REJECTED}")
        .selectExpr("consultation_id", "invoice", "claim_id", "invoice_date", "amount")
    )
    start_dates = sources["consultation"].groupBy(*exprs("id AS consultation_id"))
    start_dates = start_dates.agg(
        *exprs(f"{local_day('min(created_at)')} AS first_day")
    )
    matched_charges = eager_checkpoint(
        skew_join(charges, start_dates, ["consultation_id"])
    )
    finding_expr = """CASE WHEN invoice_date < first_day THEN 'not_started'
                      WHEN status_when_billed IS NULL THEN 'status_unknown'
                      WHEN status_when_billed <> 'COMPLETED' THEN 'not_completed' END"""
    with_status = asof_join(
        matched_charges, daily_status, ["consultation_id"], "invoice_date"
    )
    classified = with_status.selectExpr(
        "* EXCEPT (first_day)", f"{finding_expr} AS finding"
    )
    return classified.filter("finding IS NOT NULL")


def _count_orders(sources: Tables) -> DataFrame:
    delivery_status = sources["medicine_order"].selectExpr(
        "id AS order_id", f"{trim_upper('order_status')} = 'DELIVERED' AS delivered"
    )
    links = sources["consult_order_map"].selectExpr("consultation_id", "order_id")
    return (
        lookup_join(links.dropna().distinct(), delivery_status, ["order_id"])
        .groupBy("consultation_id")
        .agg(
            *exprs(
                "count(*) AS placed_orders", "count_if(delivered) AS delivered_orders"
            )
        )
    )
