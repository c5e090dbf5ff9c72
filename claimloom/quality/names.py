"""Data quality checks for misspelt insurer and patient names."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs
from claimloom.functions.text import normalize_name, trim_lower
from claimloom.operators.dedupe import min_per_key
from claimloom.operators.joins import skew_join
from claimloom.operators.similarity import find_fuzzy_matches, find_fuzzy_pairs
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder


def unmapped_insurer_names(
    spark: SparkSession, source_dir: str, max_distance: int = 3
) -> DataFrame:
    """Return payer names missing from the alias table, with row counts and the closest match."""
    sources = SourceFolder(spark, source_dir)
    known_names = (
        sources["insurer_alias"]
        .filter("insurance_name IS NOT NULL")
        .selectExpr("explode(array(alias_text, insurance_name)) AS typed")
        .selectExpr(f"{trim_lower('typed')} AS text")
        .dropna()
        .distinct()
    )
    name_counts = (
        sources["discharge"]
        .selectExpr("payor_name AS typed", "false AS billed")
        .union(sources["invoice_line"].selectExpr("payor", "true"))
        .groupBy(*exprs(f"{trim_lower('typed')} AS text"))
        .agg(
            *exprs(
                "count_if(NOT billed) AS discharge_rows",
                "count_if(billed) AS invoice_rows",
            )
        )
    )
    unmapped = (
        eager_checkpoint(name_counts)
        .filter("text NOT IN ('', 'nan')")
        .join(known_names, "text", "anti")
    )
    matches = find_fuzzy_matches(unmapped, known_names, max_distance)
    best_matches = min_per_key(matches, ["text"], ["distance", "match"])
    return unmapped.join(best_matches, "text", "left").selectExpr(
        "text AS spelling",
        "discharge_rows",
        "invoice_rows",
        "match AS nearest",
        "distance",
    )


def duplicate_patient_profiles(
    spark: SparkSession, source_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find pairs of profiles with identical or similar names used under the same account.

    A patient registered twice evades the abuse rules, which evaluate each profile separately.
    """
    sources = SourceFolder(spark, source_dir)
    profile_names = sources["patient_profile"].selectExpr(
        "id", f"{normalize_name('name')} AS text"
    )
    account_profiles = sources["consultation"].selectExpr(
        "patient_user_id AS account", "patient_profile_id AS id"
    )
    profiles = eager_checkpoint(
        skew_join(account_profiles.dropna().distinct(), profile_names, ["id"])
    ).dropna()

    name_counts = profiles.groupBy("account", "text").agg(
        *exprs("count(*) AS profiles")
    )
    exact_matches = name_counts.filter("profiles > 1").selectExpr(
        "account", "text", "text AS match", "0"
    )
    name_matches = find_fuzzy_pairs(name_counts, ["account"], max_distance).union(
        exact_matches
    )
    right_profiles = profiles.selectExpr("account", "text AS match", "id AS partner")
    left_profiles = skew_join(name_matches, profiles, ["account", "text"])
    pairs = skew_join(left_profiles, right_profiles, ["account", "match"])
    pair_keys = (
        "least(id, partner) AS profile_id_a",
        "greatest(id, partner) AS profile_id_b",
    )
    return (
        pairs.filter("distance > 0 OR id < partner")
        .groupBy(*exprs(*pair_keys), "distance")
        .agg(*exprs("count(*) AS shared_accounts"))
    )
