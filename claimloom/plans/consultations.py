"""Deduplicate and enrich the consultation load history to one row per consultation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimloom.functions.dates import local_day
from claimloom.operators.dedupe import latest_per_key, min_per_key
from claimloom.operators.enrich import summarize_entity_events, with_child_flags
from claimloom.operators.joins import bucket_join, lookup_join
from claimloom.operators.payloads import with_json_scalars
from claimloom.plans.feeds import IS_SUCCESSFUL
from claimloom.scratch import spill_bucketed
from claimloom.sources.catalog import Tables
from claimloom.sources.schemas import SCHEMAS

COMPLETED = "consultation_status = 'COMPLETED'"

# Departments classified as general practice; all others are specialist departments.
GENERAL_PRACTICE_DEPARTMENT_IDS = (1, 28)

# Dashboard labels, keyed by the minimum number of completed consultations per patient.
HISTORY_BUCKETS = {1: "1 Consult", 2: "2-3 Consults", 4: "More than 3 Consults"}

ENRICHED_COLUMNS = (
    "consultation_id",
    "created_at",
    "updated_at",
    "doctor_id",
    "old_consult_id",
    "order_id",
    "profile_id",
    "user_id",
    "total",
    "patient_name",
    "doctor_dpt_name",
    "consultation_status",
    "order_status",
    "order_type",
    "member_code",
    "consultation_type",
    "payor_code",
    "payor_name",
    "corporate_name",
)
HISTORY_COLUMNS = ("first_trx_date", "max_trx", "consult_per_user")
FUNNEL_COLUMNS = ("rx_flag", "order_flag", "success_flag")
_PAYER_COLUMNS = ("payor_code", "payor_name", "corporate_name")
_ORDER_KEY_EXPRS = ("patient_user_id AS user_id", "'CONSULTATION' AS order_type")
_PROFILE_ID = "string(coalesce(patient_profile_id, registered_id)) AS profile_id"
_PATIENT_NAME = "coalesce(registered_name, name) AS patient_name"


def get_current_versions(consultation: DataFrame) -> DataFrame:
    """Return the latest version of each consultation, with ``id`` renamed to ``consultation_id``."""
    versions = consultation.selectExpr(*SCHEMAS["consultation"].names)
    latest = latest_per_key(
        versions, ["id"], ["created_at", "updated_at", "ingest_date"]
    )
    return latest.withColumnRenamed("id", "consultation_id")


def get_completed_visits(consultation: DataFrame) -> DataFrame:
    """Return the current versions that are completed and have a patient id, adding ``local_day``."""
    visits = get_current_versions(consultation).filter(
        f"patient_profile_id IS NOT NULL AND {COMPLETED}"
    )
    return visits.selectExpr("*", f"{local_day('created_at')} AS local_day")


def get_creation_times(consultation: DataFrame) -> DataFrame:
    """Return each current version's ``created_at``. It is the maximum, so no other column is read."""
    versions = consultation.selectExpr("id AS consultation_id", "created_at")
    return versions.groupBy("consultation_id").agg(
        expr("max(created_at) AS created_at")
    )


def count_prescriptions(prescription: DataFrame) -> DataFrame:
    """Count the ``prescriptions`` of each consultation that has at least one."""
    consultation_ids = prescription.selectExpr("consult_id AS consultation_id")
    return consultation_ids.groupBy("consultation_id").agg(
        expr("count(*) AS prescriptions")
    )


def get_prescribing_visits(
    consultation: DataFrame, prescription: DataFrame
) -> DataFrame:
    """Return the current versions that have a doctor id, a patient id and ``prescriptions``."""
    has_patient_and_doctor = "patient_profile_id IS NOT NULL AND doctor_id IS NOT NULL"
    visits = get_current_versions(consultation).filter(has_patient_and_doctor)
    return visits.join(count_prescriptions(prescription), "consultation_id")


def with_insurance_payload(consultations: DataFrame) -> DataFrame:
    """Add ``total``, ``member_code`` and ``insurance_state`` from the insurance JSON."""
    keys = ["total", "member_code"]
    return with_json_scalars(consultations, "insurance_data", keys, "insurance_state")


def parse_profile_payload(consultations: DataFrame) -> DataFrame:
    """Add ``name``, ``profile_code`` and ``profile_state`` from the patient JSON."""
    keys = ["name", "profile_code"]
    return with_json_scalars(
        consultations, "patient_profile_data", keys, "profile_state"
    )


def with_member_code(consultations: DataFrame) -> DataFrame:
    """Add ``member_code`` from the insurance JSON, converting empty strings to null.

    The generator blocks predicate pushdown, so filtering on the code does not parse the JSON twice.
    """
    parsed = with_json_scalars(consultations, "insurance_data", ["member_code"])
    member_code_expr = "explode(array(nullif(member_code, ''))) AS member_code"
    return parsed.selectExpr("* EXCEPT (member_code)", member_code_expr)


def flatten_members(sources: Tables) -> DataFrame:
    """Return the distinct combinations of member code, payer code, payer name and employer name."""
    org_units = sources["org_unit"]
    payers = org_units.selectExpr("id AS payor_id", "name AS payor_name")
    employers = org_units.selectExpr("id AS corporate_id", "name AS corporate_name")
    plans = sources["assigned_plan"].withColumnRenamed("id", "assigned_plan_id")
    plans = lookup_join(
        lookup_join(plans, payers, ["payor_id"]), employers, ["corporate_id"]
    )
    members = lookup_join(sources["insured_member"], plans, ["assigned_plan_id"])
    return members.selectExpr("member_code", *_PAYER_COLUMNS).distinct()


def enrich_consultations(
    current: DataFrame, sources: Tables, *passthrough_columns: str
) -> DataFrame:
    """Join order, payer, department and patient details to each current consultation.

    Lookups are first deduplicated to the smallest row per join key, so the joins never fan out and
    need no further deduplication. The ``passthrough_columns`` of ``current`` are kept in the output.
    """
    df = _with_order(current, sources)
    df = parse_profile_payload(with_insurance_payload(df))
    df = _with_patient(_with_payer(_with_department(df, sources), sources), sources)
    return df.selectExpr("*", *_ORDER_KEY_EXPRS).selectExpr(
        *ENRICHED_COLUMNS, *passthrough_columns
    )


def with_profile_id(current: DataFrame, sources: Tables) -> DataFrame:
    """Add the same ``profile_id`` as ``enrich_consultations``, parsing JSON only where needed."""
    fallback_payload = expr(
        "IF(patient_profile_id IS NULL, patient_profile_data, NULL)"
    )
    parsed = parse_profile_payload(
        current.withColumn("patient_profile_data", fallback_payload)
    )
    passthrough_columns = (
        name for name in current.columns if name != "patient_profile_data"
    )
    return _with_patient(parsed, sources).selectExpr(*passthrough_columns, "profile_id")


def patient_histories(consultations: DataFrame) -> DataFrame:
    """Aggregate completed consultations per patient: first date, count and frequency bucket."""
    completed = consultations.filter(COMPLETED)
    histories = summarize_entity_events(
        completed, "profile_id", "created_at", HISTORY_BUCKETS
    )
    return histories.toDF("profile_id", *HISTORY_COLUMNS)


def with_patient_history(consultations: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the patient's history to each consultation, regardless of its status."""
    return lookup_join(consultations, histories, ["profile_id"], salt="consultation_id")


def with_funnel_flags(
    current: DataFrame, sources: Tables, decisions: DataFrame
) -> DataFrame:
    """Flag whether each consultation led to a prescription, an order and a successful claim.

    An order implies a prescription. ``decisions`` holds discharge statuses with legacy ids remapped.
    """
    funnel_steps = {
        "prescribed": sources["prescription"].selectExpr(
            "consult_id AS consultation_id"
        ),
        "order_flag": sources["consult_order_map"].filter("order_id IS NOT NULL"),
        "success_flag": decisions.filter(IS_SUCCESSFUL),
    }
    flagged = with_child_flags(current, "consultation_id", funnel_steps)
    return flagged.selectExpr(
        "* EXCEPT (prescribed)", "prescribed | order_flag AS rx_flag"
    )


def consultation_overview(sources: Tables, decisions: DataFrame) -> DataFrame:
    """Return enriched consultations with patient history and prescription, order and claim flags."""
    current = get_current_versions(sources["consultation"])
    # Join the flags first, while the rows are still partitioned by consultation.
    df = enrich_consultations(
        with_funnel_flags(current, sources, decisions), sources, *FUNNEL_COLUMNS
    )
    df = with_patient_history(df, patient_histories(with_profile_id(current, sources)))
    return df.selectExpr(*ENRICHED_COLUMNS, *HISTORY_COLUMNS, *FUNNEL_COLUMNS)


def whole_overview(sources: Tables, decisions: DataFrame) -> DataFrame:
    """Return the ``consultation_overview`` result, optimized for reading all rows and columns.

    The wide rows are shuffled once and bucketed by consultation. The member code, profile code and
    patient lookups run on narrow projections, and only their results are joined back.
    """
    key = "consultation_id"
    parsed = parse_profile_payload(
        with_insurance_payload(get_current_versions(sources["consultation"]))
    )
    payload_columns = (
        "insurance_data",
        "insurance_state",
        "patient_profile_data",
        "profile_state",
    )
    current = spill_bucketed(
        parsed.drop("old_consult_id", "ingest_date", *payload_columns), key
    )

    payers = _with_payer(current.select(key, "member_code").dropna(), sources)
    profiles = _with_profile(current.select(key, "profile_code").dropna(), sources)
    patients = (
        _with_profile(current.filter("patient_profile_id IS NULL"), sources)
        .unionByName(
            current.filter("patient_profile_id IS NOT NULL"), allowMissingColumns=True
        )
        .selectExpr(key, _PROFILE_ID, "created_at", "consultation_status")
    )
    histories = with_patient_history(patients, patient_histories(patients))

    df = _with_order(with_funnel_flags(current, sources, decisions), sources)
    for lookup_result in (
        payers.select(key, *_PAYER_COLUMNS),
        profiles.drop("profile_code"),
        histories.select(key, *HISTORY_COLUMNS),
    ):
        df = bucket_join(df, lookup_result, [key], "left")
    df = _with_department(df, sources).selectExpr(
        "*", _PROFILE_ID, _PATIENT_NAME, *_ORDER_KEY_EXPRS
    )
    return df.selectExpr(*ENRICHED_COLUMNS, *HISTORY_COLUMNS, *FUNNEL_COLUMNS)


def _with_order(df: DataFrame, sources: Tables) -> DataFrame:
    statuses = sources["medicine_order"].selectExpr("id AS order_id", "order_status")
    order_links = lookup_join(
        sources["consult_order_map"], statuses, ["order_id"], salt="consultation_id"
    )
    columns = ["old_consult_id", "order_id", "order_status"]
    orders = min_per_key(order_links, ["consultation_id"], columns)
    return df.drop("old_consult_id").join(orders, "consultation_id", "left")


def _with_department(df: DataFrame, sources: Tables) -> DataFrame:
    departments = sources["org_unit"].selectExpr(
        "id AS department_id",
        "name AS doctor_dpt_name",
        f"id IN {GENERAL_PRACTICE_DEPARTMENT_IDS} AS is_general",
    )
    df = lookup_join(df, departments, ["department_id"])
    return df.selectExpr("*", "IF(is_general, 'GP', 'SP') AS consultation_type")


def _with_payer(df: DataFrame, sources: Tables) -> DataFrame:
    payers = min_per_key(flatten_members(sources), ["member_code"], _PAYER_COLUMNS)
    return lookup_join(df, payers, ["member_code"], salt="consultation_id")


def _with_patient(df: DataFrame, sources: Tables) -> DataFrame:
    return _with_profile(df, sources).selectExpr("*", _PROFILE_ID, _PATIENT_NAME)


def _with_profile(df: DataFrame, sources: Tables) -> DataFrame:
    profiles = sources["patient_profile"].selectExpr(
        "code AS profile_code", "id AS registered_id", "name AS registered_name"
    )
    patients = min_per_key(
        profiles, ["profile_code"], ["registered_id", "registered_name"]
    )
    return lookup_join(df, patients, ["profile_code"], salt="consultation_id")
