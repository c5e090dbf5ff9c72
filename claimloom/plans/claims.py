"""Deduplicate the reconciled feeds to one claim per consultation and compute its amount."""

from datetime import date

from pyspark.sql import DataFrame

from claimloom.functions.dates import local_day, to_local_time
from claimloom.functions.money import sum_fees
from claimloom.functions.sql import literal
from claimloom.functions.text import sorted_string_agg, trim_upper
from claimloom.operators.dedupe import min_per_key
from claimloom.plans.feeds import RECONCILED_COLUMNS

# Earlier billing dates are treated as data entry errors.
EARLIEST_BILLING_DAY = date(2022, 1, 1)

EMPLOYER = trim_upper("coalesce(invoice_corporate, corporate_name_plan)")


def latest_claims(reconciled: DataFrame) -> DataFrame:
    """Return each consultation's latest billed row, with diagnoses aggregated from all its rows.

    Null dates sort last. Ties are broken by the smallest invoice number, then diagnosis text, then
    the remaining columns from left to right.
    """
    sort_columns = ("age", "invoice_id", "own_codes")
    excluded_columns = ("consultation_id", "invoice_id", "icdx")
    tiebreak_columns = [
        name for name in RECONCILED_COLUMNS if name not in excluded_columns
    ]
    candidates = (
        reconciled.filter("consultation_id IS NOT NULL")
        .withColumnRenamed("icdx", "own_codes")
        .selectExpr("*", f"coalesce(-unix_date(invoice_date), {2**31 - 1}) AS age")
    )
    codes_agg_expr = f"{sorted_string_agg('own_codes')} AS icdx"
    latest = min_per_key(
        candidates,
        ["consultation_id"],
        [*sort_columns, *tiebreak_columns],
        codes_agg_expr,
    )
    return latest.selectExpr(*RECONCILED_COLUMNS)


def with_latest_claim(consultations: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Join each consultation to its latest claim, suffixing the plan's name columns with ``_plan``."""
    plan_renames = {
        "payor_name": "payor_name_plan",
        "corporate_name": "corporate_name_plan",
    }
    renamed = consultations.withColumnsRenamed(plan_renames)
    return renamed.join(latest_claims(reconciled), "consultation_id", "left")


def with_valuation(claims: DataFrame) -> DataFrame:
    """Add local timestamps, the B2B flag and the claim amount, and resolve ``invoice_date``.

    Invoiced fees take precedence over approved fees. A missing or invalid billing date falls back
    to the consultation's local creation date.
    """
    amount_expr = sum_fees(
        "coalesce(invoice_rx_fee, rx_approved_price)",
        "coalesce(invoice_consult_fee, consult_approved_price)",
    )
    is_valid_date = f"stated_date >= {literal(EARLIEST_BILLING_DAY)}"
    return claims.withColumnRenamed("invoice_date", "stated_date").selectExpr(
        "* EXCEPT (stated_date)",
        f"{to_local_time('created_at')} AS created_at_jkt",
        f"{to_local_time('updated_at')} AS updated_at_jkt",
        "int(coalesce(member_code, status_discharge) IS NOT NULL) AS is_b2b_trx_new",
        f"{amount_expr} AS claim_amount_new",
        f"IF({is_valid_date}, stated_date, {local_day('created_at')}) AS invoice_date",
    )
