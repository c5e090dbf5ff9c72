"""Detect insurance cards that are shared between patients or used unusually often."""

import math

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs
from claimloom.plans.consultations import get_current_versions, with_member_code
from claimloom.sources.catalog import SourceFolder

# Per-task sketches are pre-aggregated into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def shared_member_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cards used by multiple patients, with the most frequent user and usage by the others."""
    consultations = get_current_versions(
        SourceFolder(spark, source_dir)["consultation"]
    )
    use_counts = (
        with_member_code(consultations.filter("patient_profile_id IS NOT NULL"))
        .filter("member_code IS NOT NULL")
        .selectExpr(
            "member_code",
            "stack(2, true, patient_profile_id, false, patient_user_id) AS (is_patient, holder)",
        )
        .groupBy("member_code", "is_patient", "holder")
        .agg(*exprs("count(*) AS uses"))
    )
    card_stats = use_counts.groupBy("member_code").agg(
        *exprs(
            "count_if(is_patient) AS patients",
            "count(holder) FILTER (WHERE NOT is_patient) AS accounts",
            "sum(uses) FILTER (WHERE is_patient) AS consultations",
            "min(struct(-uses AS rank, holder, uses)) FILTER (WHERE is_patient) AS main",
        )
    )
    return card_stats.filter("patients > 1").selectExpr(
        "* EXCEPT (main)",
        "main.holder AS main_profile_id",
        "consultations - main.uses AS other_consultations",
    )


def approx_heavy_cards(
    spark: SparkSession,
    source_dir: str,
    min_share: float = 0.0005,
    max_error: float = 0.0001,
) -> DataFrame:
    """Find heavy hitters: cards that appear in at least ``min_share`` of loaded rows with a card.

    Runs in one pass, using a fixed-size frequent-items sketch instead of a count per card.
    Estimates are off by at most ``max_error`` of the rows, so there are no false negatives, but
    cards up to twice that error below the threshold may also be returned.
    """
    versions = with_member_code(SourceFolder(spark, source_dir)["consultation"])
    # A sketch that tracks m items has an error below 3.5 / m of the row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    sketch_expr = f"approx_top_k_accumulate(member_code, {max_items_tracked})"
    sketches = (
        versions.filter("member_code IS NOT NULL")
        .selectExpr(
            "member_code", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(*exprs(f"{sketch_expr} AS sketch", "count(*) AS rows"))
    )
    # Group by a constant: in a global aggregation, a task with no input would emit an empty sketch,
    # which Spark fails to serialise.
    merged_sketch = sketches.groupBy(*exprs("true AS everything")).agg(
        *exprs(
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(rows) AS total_rows",
        )
    )
    estimates_expr = f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (member_code, estimated_rows)"
    is_heavy_hitter = f"estimated_rows >= {min_share - max_error}D * total_rows"
    return merged_sketch.selectExpr(estimates_expr, "total_rows").filter(
        is_heavy_hitter
    )
