"""Reconcile the two manually maintained claim feeds: insurer decisions (discharges) and invoice lines."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from claimloom.functions.money import sum_fees
from claimloom.functions.sql import literal
from claimloom.functions.text import trim_upper
from claimloom.operators.reconcile import remap_legacy_ids, reconcile
from claimloom.scratch import spill_to_parquet
from claimloom.session import use_zstd_compression
from claimloom.sources.catalog import Tables

# Legacy ids are trusted only if they were ingested before this date.
LEGACY_CUTOFF = date(2024, 2, 10)

# The current and legacy consultation id columns of each feed.
FEED_ID_COLUMNS = {
    "discharge": ("consultation_id", "old_consultation_id"),
    "invoice_line": ("consult_id", "old_consult_id"),
}

IS_INVOICE_LINE = "(feed = 'invoice_line')"
APPROVED_AMOUNT = sum_fees("rx_fee_rx_excess", "consult_fee_consult_excess")
BILLED_AMOUNT = sum_fees("approve_obat", "approve_konsul")
INVOICE_STATUS = trim_upper("final_status")
IS_REJECTED = f"({INVOICE_STATUS} <=> 'REJECTED')"
# The business rule is a plain substring match, so 'Unsuccessful' matches too.
IS_SUCCESSFUL = "(status_discharge RLIKE '(?i)success')"
# Stricter match for actual approvals: a word in the status must start with 'success'.
IS_APPROVED = r"(status_discharge RLIKE r'(?i)\bsuccess')"

# Reconciled column names, as used by the dashboards, mapped to their source expressions.
RECONCILED_COLUMNS = {
    "consultation_id": "consultation_id",
    "invoice_date": "coalesce(invoice_date, consultation_date)",
    "rx_total_ops": "rx_fee_ops_admin",
    "rx_approved_price": "rx_fee_rx_excess",
    "consult_total_ops": "consult_fee_ops",
    "consult_approved_price": "consult_fee_consult_excess",
    "coshare": "coshare",
    "status_discharge": "status_discharge",
    "consultation_date": "consultation_date",
    "corporate_name": "corporate_name",
    "payor_name": "payor_name",
    "invoice_claim_id": "claim_id",
    "invoice_order_id": "order_id",
    "invoice_order_id2": "order_id_2",
    "invoice_consult_fee": "approve_konsul",
    "invoice_rx_fee": "approve_obat",
    "invoice_id": "invoice",
    "final_status": "final_status",
    "icdx": "icdx",
    "invoice_corporate": "coalesce(corporate, corporate_name)",
    "insurance_name": "payor",
}


def legacy_id_map(consultation: DataFrame, cutoff: date = LEGACY_CUTOFF) -> DataFrame:
    """Return the distinct ``legacy_id`` to ``current_id`` mappings ingested before ``cutoff``."""
    trusted = consultation.filter(
        f"ingest_date < {literal(cutoff)} AND old_consult_id IS NOT NULL"
    )
    return trusted.selectExpr(
        "old_consult_id AS legacy_id", "id AS current_id"
    ).distinct()


def stack_feeds(
    tables: Tables, feeds: Sequence[str] = tuple(FEED_ID_COLUMNS)
) -> DataFrame:
    """Union the feeds, with common ``feed``, ``own_id`` and ``legacy_id`` columns."""
    tagged_feeds = []
    for name in feeds:
        id_column, legacy_column = FEED_ID_COLUMNS[name]
        id_exprs = (
            f"'{name}' AS feed",
            f"{id_column} AS own_id",
            f"{legacy_column} AS legacy_id",
        )
        tagged_feeds.append(
            tables[name].selectExpr(
                *id_exprs, f"* EXCEPT ({id_column}, {legacy_column})"
            )
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_feeds
    )


def rebase_feeds(sources: Tables, legacy_cutoff: date = LEGACY_CUTOFF) -> DataFrame:
    """Union the feeds and remap each row to its current ``consultation_id``."""
    id_map = legacy_id_map(sources["consultation"], legacy_cutoff)
    return remap_legacy_ids(stack_feeds(sources), id_map, "consultation_id")


def spill_partitioned_by_feed(remapped: DataFrame) -> DataFrame:
    """Spill the remapped rows to Parquet, partitioned by feed and by whether the id is null.

    This layout lets ``join_feeds`` decode the wide columns of each row only once.
    """
    tagged = remapped.selectExpr("*", "int(consultation_id IS NULL) AS unidentified")
    with use_zstd_compression(remapped.sparkSession):
        return spill_to_parquet(
            tagged.drop("own_id", "legacy_id"), "feed", "unidentified"
        )


def join_feeds(remapped: DataFrame) -> DataFrame:
    """Full outer join discharges and invoice lines on ``consultation_id``.

    The invoice line takes precedence when both provide the date, the diagnoses or the employer.
    """
    select_exprs = (
        f"{source_expr} AS {name}" for name, source_expr in RECONCILED_COLUMNS.items()
    )
    projected = remapped.selectExpr(*select_exprs, f"{IS_INVOICE_LINE} AS billed")
    return reconcile(projected, "consultation_id", preferred="billed")
