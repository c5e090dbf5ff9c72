"""Resolve manually entered payer names and codes to a canonical insurer name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs, literal
from claimloom.functions.text import trim_lower, trim_upper
from claimloom.operators.joins import lookup_join

# Intermediaries that only forward claims. The actual insurer is the payer on the discharge.
AGGREGATORS = ("AAA", "KLAIMORA", "PT ORVANA (KLAIMORA)")

# Match rules in order of precedence.
_MATCH_PRIORITY = ("claim_code", "member_code", "known_name", "old_name", "payor_name")


def with_insurer(
    claims: DataFrame,
    insurer_alias: DataFrame,
    aggregators: Sequence[str] = AGGREGATORS,
) -> DataFrame:
    """Add ``claim_payer`` (the payer as spelled on the claim), ``insurer`` and ``matched_by``.

    Matches are tried in order: ``claim_payer`` as an insurer code, the member's payer code, then
    ``claim_payer`` as a current and as a former name. The fallback is the payer on the discharge.
    """
    spelling_index = _build_spelling_index(insurer_alias)
    code_index = spelling_index.selectExpr(
        "claim_payer AS card_payer", "by_claim_code AS by_member_code"
    )
    df = claims.selectExpr(
        "*",
        f"{trim_lower('coalesce(insurance_name, payor_name)')} AS claim_payer",
        "lower(payor_code) AS card_payer",
        f"{trim_upper('payor_name')} AS by_payor_name",
    )
    df = lookup_join(
        lookup_join(df, spelling_index, ["claim_payer"]), code_index, ["card_payer"]
    )

    match_columns = [f"by_{rule}" for rule in _MATCH_PRIORITY]
    first_match = f"coalesce({', '.join(match_columns)})"
    when_clauses = " ".join(
        f"WHEN by_{rule} IS NOT NULL THEN '{rule}'" for rule in _MATCH_PRIORITY
    )
    is_aggregator = (
        f"{first_match} IN ({', '.join(map(literal, aggregators)) or 'NULL'})"
    )
    return df.selectExpr(
        "*",
        f"CASE {when_clauses} ELSE 'none' END AS matched_by",
        f"IF({is_aggregator}, by_payor_name, {first_match}) AS insurer",
    ).drop("card_payer", *match_columns)


def build_insurer_spelling_map(insurer_alias: DataFrame) -> DataFrame:
    """Map each ``spelling`` to every ``insurer`` it matches by code, current name or former name."""
    spellings_expr = (
        f"array({trim_lower('alias_text')}, {trim_lower('insurance_name')})"
    )
    insurer_expr = f"{trim_upper('insurance_name')} AS insurer"
    mappings = insurer_alias.selectExpr(
        f"explode({spellings_expr}) AS spelling", insurer_expr
    )
    return mappings.dropna().distinct()


def _build_spelling_index(insurer_alias: DataFrame) -> DataFrame:
    """Return one row per spelling, with the insurer it matches by code, name and former name."""
    spellings_expr = f"""stack(
        2,
        sheet, {trim_lower("alias_text")}, false,
        sheet, {trim_lower("insurance_name")}, true
    ) AS (sheet, claim_payer, is_name)"""
    match_conditions = {
        "by_claim_code": "sheet = 'payor_code' AND NOT is_name",
        "by_known_name": "sheet = 'payor_code' AND is_name",
        "by_old_name": "sheet = 'old_name' AND NOT is_name",
    }
    agg_exprs = (
        f"min(insurer) FILTER (WHERE {condition}) AS {name}"
        for name, condition in match_conditions.items()
    )
    return (
        insurer_alias.selectExpr(
            spellings_expr, f"{trim_upper('insurance_name')} AS insurer"
        )
        .groupBy("claim_payer")
        .agg(*exprs(*agg_exprs))
    )
