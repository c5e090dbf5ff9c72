"""Jobs that expose the output of individual refresh steps, for tracing data lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.claims import with_latest_claim, with_valuation
from claimloom.plans.consultations import (
    FUNNEL_COLUMNS,
    get_creation_times,
    get_current_versions,
    enrich_consultations,
    flatten_members,
    patient_histories,
    with_funnel_flags,
    with_insurance_payload,
    with_profile_id,
    parse_profile_payload,
)
from claimloom.plans.feeds import LEGACY_CUTOFF, rebase_feeds
from claimloom.plans.flags import (
    diagnosis_bursts,
    flag_claims,
    prescription_bursts,
    same_day_claims,
)
from claimloom.plans.insurers import with_insurer
from claimloom.plans.warehouse import RECONCILED_TABLE, Warehouse
from claimloom.sources.catalog import SourceFolder


def consultation_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each consultation in the load history."""
    return get_current_versions(SourceFolder(spark, source_dir)["consultation"])


def consultation_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract member code, billed total, patient identity and parse status from JSON payloads."""
    parsed_df = parse_profile_payload(
        with_insurance_payload(consultation_current(spark, source_dir))
    )
    return parsed_df.selectExpr(
        "consultation_id",
        "total",
        "member_code",
        "name",
        "profile_code",
        "insurance_state",
        "profile_state",
    )


def member_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payers and employers for each member card."""
    return flatten_members(SourceFolder(spark, source_dir))


def consultation_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each consultation enriched with its order, payer, employer, department and patient."""
    sources = SourceFolder(spark, source_dir)
    return enrich_consultations(get_current_versions(sources["consultation"]), sources)


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's first completed consultation, completed count and count bucket."""
    sources = SourceFolder(spark, source_dir)
    return patient_histories(
        with_profile_id(get_current_versions(sources["consultation"]), sources)
    )


def rebased_claims(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Return all rows of both feeds with their current consultation id and their original ids."""
    return rebase_feeds(SourceFolder(spark, source_dir), legacy_cutoff)


def funnel_flags(
    spark: SparkSession, source_dir: str, legacy_cutoff: date = LEGACY_CUTOFF
) -> DataFrame:
    """Flag whether each consultation led to a prescription, an order and a successful claim."""
    sources = SourceFolder(spark, source_dir)
    consultations_df = get_creation_times(sources["consultation"])
    funnel_df = with_funnel_flags(
        consultations_df, sources, rebase_feeds(sources, legacy_cutoff)
    )
    return funnel_df.selectExpr("consultation_id", *FUNNEL_COLUMNS)


def latest_claim(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each consultation's most recently billed claim row with all its diagnosis strings."""
    return Warehouse.open(spark, source_dir, store_dir).latest_claims()


def claim_valuation(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each consultation's claim amount, invoice date, local timestamps and B2B flag."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    current_df = with_insurance_payload(
        get_current_versions(warehouse.sources["consultation"])
    )
    return with_valuation(
        with_latest_claim(current_df, warehouse.table(RECONCILED_TABLE))
    ).selectExpr(
        "consultation_id",
        "created_at_jkt",
        "updated_at_jkt",
        "is_b2b_trx_new",
        "claim_amount_new",
        "invoice_date",
    )


def insurer_name_resolution(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each consultation's resolved insurer and the lookup that matched it."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    sources = warehouse.sources
    enriched_df = enrich_consultations(
        get_current_versions(sources["consultation"]), sources
    )
    claims_df = with_latest_claim(enriched_df, warehouse.table(RECONCILED_TABLE))
    resolved_df = with_insurer(claims_df, sources["insurer_alias"])
    return resolved_df.selectExpr(
        "consultation_id", "claim_payer", "matched_by", "insurer"
    )


def repeat_diagnosis_bursts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return claims flagged because a patient has the same diagnosis three times in seven days."""
    return diagnosis_bursts(
        Warehouse.open(spark, source_dir, store_dir).screening_events()
    )


def repeat_prescription_bursts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return claims flagged because three occur in seven days, all with or all without medicine."""
    return prescription_bursts(
        Warehouse.open(spark, source_dir, store_dir).screening_events()
    )


def same_day_consultations(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return claims flagged because a patient has more than two on the same invoice date."""
    return same_day_claims(
        Warehouse.open(spark, source_dir, store_dir).screening_events()
    )


def merged_flags(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Combine the results of all three fraud rules into one row per flagged claim."""
    return flag_claims(Warehouse.open(spark, source_dir, store_dir).screening_events())
