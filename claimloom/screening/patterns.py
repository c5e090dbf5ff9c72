"""Detect abuse patterns that the three standard rules do not cover."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import local_day
from claimloom.functions.sql import exprs
from claimloom.operators.bursts import find_sliding_window_bursts
from claimloom.operators.joins import lookup_join, skew_join
from claimloom.operators.rolling import rolling_distinct_count
from claimloom.operators.running import exact_quantiles, with_running_totals
from claimloom.plans.consultations import (
    COMPLETED,
    get_current_versions,
    get_prescribing_visits,
)
from claimloom.plans.flags import BURST_WINDOW_DAYS, diagnosis_bursts
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder


def sliding_week_bursts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_claims: int = 3,
) -> DataFrame:
    """Find bursts of at least ``min_claims`` claims per patient and cleaned diagnosis in 7 days.

    ``caught`` indicates whether the standard anchor-based rule also flags the claim, which shows
    what that rule misses.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    events = warehouse.screening_events()
    diagnosis_events = events.drop("icdx").join(
        warehouse.diagnoses(), "consultation_id"
    )
    bursts = find_sliding_window_bursts(
        diagnosis_events, ["profile_id", "icdx"], "dt", BURST_WINDOW_DAYS, min_claims
    )
    already_flagged = diagnosis_bursts(events).selectExpr(
        "consultation_id", "true AS caught"
    )
    return lookup_join(bursts, already_flagged, ["consultation_id"]).selectExpr(
        "consultation_id",
        "icdx",
        "profile_id",
        "dt",
        "peak",
        "caught IS NOT NULL AS caught",
    )


def doctor_shopping(
    spark: SparkSession, source_dir: str, min_doctors: int = 3
) -> DataFrame:
    """Find days when a patient had prescriptions from ``min_doctors`` or more doctors in 7 days."""
    sources = SourceFolder(spark, source_dir)
    visits = get_prescribing_visits(sources["consultation"], sources["prescription"])
    rolling_counts = rolling_distinct_count(
        visits.selectExpr("*", f"{local_day('created_at')} AS local_day"),
        keys=["patient_profile_id"],
        member="doctor_id",
        day="local_day",
        span=BURST_WINDOW_DAYS + 1,
        count="doctors",
        consultations="1",
        prescriptions="prescriptions",
    )
    return rolling_counts.filter(f"doctors >= {min_doctors}")


def medicine_fee_outliers(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_peers: int = 20,
) -> DataFrame:
    """Find medicine fees above Q3 + 3 * IQR for their diagnosis."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    fees = warehouse.latest_claims().selectExpr(
        "consultation_id", "coalesce(invoice_rx_fee, rx_approved_price) AS medicine_fee"
    )
    positive_fees = fees.filter("medicine_fee > 0")
    diagnosis_fees = eager_checkpoint(
        warehouse.diagnoses().join(positive_fees, "consultation_id")
    )
    quartiles = exact_quantiles(
        diagnosis_fees, ["icdx"], "medicine_fee", {"q1": 0.25, "q3": 0.75}, "peers"
    )
    return (
        skew_join(diagnosis_fees, quartiles.filter(f"peers >= {min_peers}"), ["icdx"])
        .filter("medicine_fee > q3 + 3 * (q3 - q1)")
        .selectExpr("consultation_id", "icdx", "medicine_fee", "peers", "q1", "q3")
    )


def doctor_concurrency(
    spark: SparkSession, source_dir: str, min_open: int = 3, shift_hours: int = 12
) -> DataFrame:
    """Find local days when a doctor had at least ``min_open`` overlapping completed consultations.

    Regardless of duration, a consultation ends when its first completed version is written; later
    versions are edits. That end time is invalid if the version corrects an earlier outcome or was
    written more than ``shift_hours`` after the start. No end time is imputed in that case: the
    consultation counts towards ``without_end`` instead of ``most_at_once``, and a day is reported
    if the sum of the two reaches ``min_open``.
    """
    history = SourceFolder(spark, source_dir)["consultation"]
    status = "upper(consultation_status)"
    end_times = history.groupBy(*exprs("id AS consultation_id")).agg(
        *exprs(
            f"min(updated_at) FILTER (WHERE {status} = 'COMPLETED') AS completed_at",
            f"min(updated_at) FILTER (WHERE {status} NOT IN ('WAITING', 'ONGOING')) AS closed_at",
        )
    )
    has_valid_end = (
        "completed_at = closed_at AND completed_at > created_at "
        f"AND completed_at <= created_at + INTERVAL {shift_hours} HOURS"
    )
    events_expr = "stack(2, created_at, int(usable), true, completed_at, -1, false)"
    count_exprs = ("count_if(starts) AS started", "count_if(NOT usable) AS without_end")
    concurrency_deltas = (
        get_current_versions(history)
        .filter(f"{COMPLETED} AND doctor_id IS NOT NULL")
        .join(end_times, "consultation_id")
        .selectExpr("*", f"{has_valid_end} AS usable")
        .selectExpr("doctor_id", "usable", f"{events_expr} AS (moment, change, starts)")
        .filter("starts OR usable")
        .groupBy("doctor_id", "moment")
        .agg(*exprs("sum(change) AS change", *count_exprs))
    )
    agg_exprs = (
        "sum(started) AS consultations",
        "sum(without_end) AS without_end",
        "max(open) AS most_at_once",
    )
    return (
        with_running_totals(
            concurrency_deltas, ["doctor_id"], ["moment"], {"open": "change"}
        )
        .filter("started > 0")
        .groupBy("doctor_id", *exprs(f"{local_day('moment')} AS local_day"))
        .agg(*exprs(*agg_exprs))
        .filter(f"most_at_once + without_end >= {min_open}")
    )
