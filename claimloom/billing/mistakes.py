"""Billing error checks: reused numbers, misdirected claims and unmatched credit notes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.billing.feeds import read_invoice_lines, parse_order_id
from claimloom.functions.money import cast_money, sum_amount
from claimloom.functions.sql import exprs
from claimloom.functions.text import trim_lower, trim_upper
from claimloom.operators.joins import semi_join, anti_join, lookup_join, skew_join
from claimloom.plans.consultations import flatten_members
from claimloom.plans.feeds import LEGACY_CUTOFF
from claimloom.plans.insurers import AGGREGATORS, build_insurer_spelling_map
from claimloom.plans.warehouse import CLAIMS_TABLE, Warehouse
from claimloom.scratch import spill_to_parquet
from claimloom.sources.catalog import SourceFolder


def reused_billing_numbers(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Find claim numbers and medicine order ids billed under more than one consultation.

    A number is reported if no single consultation accounts for all the lines that reference it, so
    one line alone is never reported, even if its legacy id maps to two consultations. Each line is
    counted once in the totals.
    """
    first_order = parse_order_id("order_id")
    second_order = parse_order_id("order_id_2")
    unpivot_expr = f"""stack(
        3,
        'claim', {trim_upper("claim_id")},
        'order', string({first_order}),
        'order', string(nullif({second_order}, {first_order}))
    ) AS (kind, number)"""
    consultation_aggs = (
        "count(*) AS own_lines",
        "count_if(NOT is_copy) AS invoice_lines",
        f"{sum_amount('amount', 'NOT is_copy')} AS amount",
    )
    number_aggs = (
        "count(*) AS consultations",
        "sum(invoice_lines) AS invoice_lines",
        f"{sum_amount('amount')} AS amount",
        "min(consultation_id) AS first_consultation_id",
        "max(consultation_id) AS last_consultation_id",
        "max(own_lines) < sum(invoice_lines) AS is_reused",
    )
    return (
        read_invoice_lines(SourceFolder(spark, source_dir), legacy_cutoff)
        .selectExpr("consultation_id", "amount", "is_copy", unpivot_expr)
        .filter("consultation_id IS NOT NULL AND number RLIKE '[0-9]'")
        .groupBy("kind", "number", "consultation_id")
        .agg(*exprs(*consultation_aggs))
        .groupBy("kind", "number")
        .agg(*exprs(*number_aggs))
        .filter("is_reused")
        .drop("is_reused")
    )


def unmatched_credit_notes(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Find credit notes that outnumber their consultation's charges of the same amount."""
    lines = read_invoice_lines(SourceFolder(spark, source_dir), legacy_cutoff)
    return (
        lines.filter("consultation_id IS NOT NULL")
        .groupBy("consultation_id", *exprs("abs(amount) AS line_amount"))
        .agg(
            *exprs(
                "count_if(amount < 0) AS credit_notes",
                "count_if(amount > 0) AS charges",
            )
        )
        .filter("credit_notes > charges")
        .selectExpr(
            "*",
            f"{cast_money('(credit_notes - charges) * line_amount')} AS overcredited",
        )
    )


def misdirected_claims(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find claims sent to a known insurer that provides none of the card's plans.

    Only the payer spelling on the claim is resolved, or the one on the discharge if the claim names
    an aggregator. A spelling that maps to several insurers is reported only if none of them covers
    the card. ``insurer`` is the insurer billed and ``card_insurer`` the one to bill instead; if
    there are several, each is the first alphabetically.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    members = flatten_members(warehouse.sources)
    coverage = members.selectExpr(
        "member_code", f"{trim_upper('payor_name')} AS insurer"
    )
    coverage = spill_to_parquet(
        coverage.filter("member_code <> '' AND insurer IS NOT NULL").distinct()
    )
    canonical_names = coverage.selectExpr("lower(insurer) AS spelling", "insurer")
    aliases = build_insurer_spelling_map(warehouse.sources["insurer_alias"])
    spelling_map = spill_to_parquet(aliases.union(canonical_names).distinct())

    aggregators = spelling_map.filter(spelling_map["insurer"].isin(*AGGREGATORS))
    aggregators = aggregators.selectExpr(
        "spelling AS insurance_name", "true AS passed_on"
    ).distinct()
    spelling_expr = (
        f"IF(passed_on, {trim_lower('payor_name')}, insurance_name) AS spelling"
    )
    output_cols = ("consultation_id", "member_code", "invoice_id", "claim_amount_new")
    claims = lookup_join(warehouse.table(CLAIMS_TABLE), aggregators, ["insurance_name"])

    known_spellings = semi_join(spelling_map, coverage, ["insurer"])
    candidates = spill_to_parquet(
        skew_join(
            claims.selectExpr(*output_cols, spelling_expr),
            known_spellings,
            ["spelling"],
        )
    )
    covered = semi_join(candidates, coverage, ["member_code", "insurer"])
    uncovered = anti_join(candidates, covered, ["consultation_id"]).groupBy(
        *output_cols
    )
    card_insurers = coverage.groupBy("member_code").agg(
        *exprs("min(insurer) AS card_insurer")
    )
    return skew_join(
        uncovered.agg(*exprs("min(insurer) AS insurer")), card_insurers, ["member_code"]
    )
