"""The three abuse detection rules: same-day claims, repeated diagnoses and repeated prescriptions."""

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs, literal
from claimloom.operators.bursts import (
    find_anchored_bursts,
    find_anchored_burst_days,
    find_daily_bursts,
)
from claimloom.operators.joins import skew_join
from claimloom.operators.skipping import bloom_prefilter
from claimloom.plans.feeds import IS_SUCCESSFUL
from claimloom.scratch import spill_to_parquet

BURST_WINDOW_DAYS = 7
MAX_CLAIMS_PER_DAY = 2
# Skew threshold: a patient with up to this many claims is screened in a single task.
BUSY_ABOVE = 1_000

SAME_DAY_FLAG = "is_consult_in_a_day"
REPEAT_PRESCRIPTION_FLAG = "multiple_prescription_order"
REPEAT_DIAGNOSIS_FLAG = "multiple_icdx"
FLAG_COLUMNS = (SAME_DAY_FLAG, REPEAT_PRESCRIPTION_FLAG, REPEAT_DIAGNOSIS_FLAG)

# Flags are 1 or null, never 0.
IS_FLAGGED = f"(coalesce({', '.join(FLAG_COLUMNS)}) IS NOT NULL)"

# The claim columns required by the rules.
FLAG_INPUT_COLUMNS = (
    "consultation_id",
    "profile_id",
    "status_discharge",
    "invoice_date",
    "icdx",
    "rx_approved_price",
)
_CLAIM_KEYS = ("consultation_id", "profile_id", "dt")
_BURST_FLAGS = (REPEAT_PRESCRIPTION_FLAG, REPEAT_DIAGNOSIS_FLAG)
_SERIES_DAY_KEYS = ("profile_id", "flag", "series", "dt")


def screening_events(claims: DataFrame) -> DataFrame:
    """Return the successful claims that have a patient id, with the billing date as ``dt``."""
    return claims.filter(f"profile_id <> '' AND {IS_SUCCESSFUL}").selectExpr(
        "consultation_id",
        "profile_id",
        "invoice_date AS dt",
        "icdx",
        "IF(rx_approved_price > 0, 1, 0) AS prescription_flag",
    )


def same_day_claims(events: DataFrame) -> DataFrame:
    """Return the claims on days when their patient has more than two, with the daily count."""
    daily_bursts = find_daily_bursts(
        events, ["profile_id"], "dt", MAX_CLAIMS_PER_DAY, "consult_in_a_day"
    )
    return daily_bursts.selectExpr(*_CLAIM_KEYS, "consult_in_a_day")


def diagnosis_bursts(events: DataFrame) -> DataFrame:
    """Return the claims in an anchored burst of the same diagnosis.

    Diagnoses are compared without normalization, and one listed twice in a consultation counts twice.
    """
    return (
        _detect_bursts(events, REPEAT_DIAGNOSIS_FLAG)
        .selectExpr(*_CLAIM_KEYS)
        .distinct()
    )


def prescription_bursts(events: DataFrame) -> DataFrame:
    """Return the claims in an anchored burst, grouped by whether or not medicine was approved."""
    bursts = _detect_bursts(events, REPEAT_PRESCRIPTION_FLAG)
    return bursts.selectExpr(*_CLAIM_KEYS, "int(series) AS prescription_flag")


def series_counts(events: DataFrame) -> DataFrame:
    """Return the ``count`` per patient, rule, series and day, which is all the burst rules need."""
    return _explode_series(events, *_BURST_FLAGS).groupBy(*_SERIES_DAY_KEYS).count()


def burst_days(counts: DataFrame) -> DataFrame:
    """Return the flagged days of each series, given each patient's complete ``series_counts``."""
    return find_anchored_burst_days(
        counts, ["profile_id", "flag"], "series", "dt", BURST_WINDOW_DAYS
    )


def flag_claims(events: DataFrame, flagged_days: DataFrame | None = None) -> DataFrame:
    """Return one row per claim flagged by any rule, with its ``date`` and all three flags.

    ``events`` must hold each patient's full history. If their ``burst_days`` are passed as
    ``flagged_days``, it only needs all events of each patient-day it covers.
    """
    flagged_days = (
        spill_to_parquet(_compute_burst_days(events))
        if flagged_days is None
        else flagged_days
    )
    candidates = _explode_series(
        bloom_prefilter(events, flagged_days, ["profile_id", "dt"]), *_BURST_FLAGS
    )
    bursts = skew_join(candidates, flagged_days.hint("merge"), _SERIES_DAY_KEYS, "semi")
    daily_bursts = same_day_claims(events).selectExpr(
        *_CLAIM_KEYS, f"'{SAME_DAY_FLAG}' AS flag"
    )
    flag_exprs = (
        f"max(IF(flag = '{name}', 1, NULL)) AS {name}" for name in FLAG_COLUMNS
    )
    grouped = bursts.drop("series").unionByName(daily_bursts).groupBy("consultation_id")
    return grouped.agg(
        *exprs("max(dt) AS date", "max(profile_id) AS profile_id", *flag_exprs)
    )


def format_flag_report(flagged: DataFrame) -> DataFrame:
    """Reshape flagged claims into the format that consumers of the flag table expect.

    A claim with a repeated diagnosis has all its flags in one row. Other claims get one row per flag.
    """
    stack_expr = f"""stack(
        3,
        {REPEAT_DIAGNOSIS_FLAG} IS NOT NULL, {SAME_DAY_FLAG}, {REPEAT_PRESCRIPTION_FLAG}, {REPEAT_DIAGNOSIS_FLAG},
        {REPEAT_DIAGNOSIS_FLAG} IS NULL, {SAME_DAY_FLAG}, NULL, NULL,
        {REPEAT_DIAGNOSIS_FLAG} IS NULL, NULL, {REPEAT_PRESCRIPTION_FLAG}, NULL
    ) AS (applies, {", ".join(FLAG_COLUMNS)})"""
    stacked = flagged.selectExpr("consultation_id", "date", "profile_id", stack_expr)
    return stacked.filter(f"applies AND {IS_FLAGGED}").drop("applies")


def with_flags(claims: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add the three flags to each consultation, aggregated over all its flag rows."""
    flag_exprs = (f"max({name}) AS {name}" for name in FLAG_COLUMNS)
    flags = flagged.groupBy("consultation_id").agg(*exprs(*flag_exprs))
    return claims.join(flags, "consultation_id", "left")


def _compute_burst_days(events: DataFrame) -> DataFrame:
    """Compute burst days with one shuffle by patient, pre-aggregating only skewed patients by day."""
    skewed_patients = (
        events.groupBy("profile_id").count().filter(f"count > {BUSY_ABOVE}")
    )
    regular_events = bloom_prefilter(
        events, skewed_patients, ["profile_id"], "anti"
    ).repartition("profile_id")
    skewed_events = bloom_prefilter(events, skewed_patients, ["profile_id"])
    return burst_days(series_counts(regular_events)).union(
        burst_days(series_counts(skewed_events))
    )


def _detect_bursts(events: DataFrame, flag: str) -> DataFrame:
    return find_anchored_bursts(
        _explode_series(events, flag), ["profile_id"], "series", "dt", BURST_WINDOW_DAYS
    )


def _explode_series(events: DataFrame, *flags: str) -> DataFrame:
    """Explode each claim into a prescription series row and a row per diagnosis, filtered to ``flags``."""
    series_expr = (
        "array_prepend(coalesce(split(icdx, ','), array()), string(prescription_flag))"
    )
    flag_expr = (
        f"IF(place = 0, '{REPEAT_PRESCRIPTION_FLAG}', '{REPEAT_DIAGNOSIS_FLAG}')"
    )
    return (
        events.selectExpr(*_CLAIM_KEYS, f"posexplode({series_expr}) AS (place, series)")
        .selectExpr(*_CLAIM_KEYS, f"{flag_expr} AS flag", "series")
        .filter(f"flag IN ({', '.join(map(literal, flags))})")
    )
