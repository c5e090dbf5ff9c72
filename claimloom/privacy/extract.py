"""Export successful claims for external analysts, generalizing quasi-identifiers for k-anonymity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, countDistinct, when

from claimloom.functions.sql import exprs
from claimloom.operators.joins import anti_join, lookup_join
from claimloom.plans.claims import EMPLOYER
from claimloom.plans.feeds import IS_SUCCESSFUL
from claimloom.plans.publication import get_publish_target
from claimloom.plans.warehouse import CLAIMS_TABLE, CODES_TABLE, Warehouse
from claimloom.scratch import spill_to_parquet

EXTRACT_TABLE = "deidentified_claims"
EXTRACT_FOLDER = "extracts"

# Quasi-identifier columns retained at each level, from finest to coarsest.
GENERALIZATION_LEVELS = {
    1: ("employer", "claim_year", "month_no", "category"),
    2: ("employer", "claim_year", "category"),
    3: ("claim_year", "category"),
    4: ("claim_year",),
}


def deidentified_claims_extract(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_patients: int = 5,
) -> DataFrame:
    """Write de-identified successful claims to ``extracts/deidentified_claims``.

    The ``deidentified_claims_report`` table counts claims per generalization level; suppressed
    claims have a null level.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    grouped_codes = warehouse.table(CODES_TABLE).groupBy("consultation_id")
    claims_df = (
        warehouse.table(CLAIMS_TABLE)
        .filter(f"profile_id IS NOT NULL AND {IS_SUCCESSFUL}")
        .join(
            grouped_codes.agg(*exprs("left(min(icdx), 3) AS category")),
            "consultation_id",
            "left",
        )
        .selectExpr(
            "profile_id",
            f"{EMPLOYER} AS employer",
            "year(invoice_date) AS claim_year",
            "month(invoice_date) AS month_no",
            "category",
            "claim_amount_new",
        )
    )
    generalized_df = spill_to_parquet(generalize_claims(claims_df, min_patients))
    report_df = generalized_df.groupBy("level").agg(*exprs("count(*) AS claims"))
    warehouse.store[f"{EXTRACT_TABLE}_report"].replace(report_df)

    released_df = generalized_df.filter("level IS NOT NULL")
    target = get_publish_target(warehouse.store, EXTRACT_FOLDER, EXTRACT_TABLE)
    # Sort so that row order does not leak the order of the source consultations.
    target.publish(released_df.orderBy(released_df.columns))
    target.free()
    return spark.read.schema(released_df.schema).parquet(target.folder.path)


def generalize_claims(claims_df: DataFrame, min_patients: int) -> DataFrame:
    """Return each claim's generalization ``level``, retained quasi-identifiers and amount.

    Each level groups the claims not released at a finer level and releases the groups with at least
    ``min_patients`` patients. Group size is measured in distinct patients, not claims.
    """
    claims_df = spill_to_parquet(claims_df)
    pending_df = spill_to_parquet(
        claims_df.select(*GENERALIZATION_LEVELS[1], "profile_id").distinct()
    )
    quasi_ids_df = pending_df.select(*GENERALIZATION_LEVELS[1]).distinct()
    for level, columns in GENERALIZATION_LEVELS.items():
        group_sizes_df = pending_df.groupBy(*columns).agg(
            countDistinct("profile_id").alias("patients")
        )
        eligible_df = group_sizes_df.filter(f"patients >= {min_patients}")
        released_df = spill_to_parquet(
            eligible_df.selectExpr(*columns, f"{level} AS level_{level}")
        )
        pending_df = anti_join(pending_df, released_df, columns, nulls_match=True)
        quasi_ids_df = lookup_join(quasi_ids_df, released_df, columns, nulls_match=True)

    finest_level = coalesce(
        *(f"level_{level}" for level in GENERALIZATION_LEVELS)
    ).alias("level")
    with_level_df = lookup_join(
        claims_df,
        quasi_ids_df.select(*GENERALIZATION_LEVELS[1], finest_level),
        GENERALIZATION_LEVELS[1],
        nulls_match=True,
    )

    def mask_column(name: str) -> Column:
        visible_levels = [
            level for level, columns in GENERALIZATION_LEVELS.items() if name in columns
        ]
        return when(col("level").isin(visible_levels), col(name)).alias(name)

    return with_level_df.select(
        "level", *map(mask_column, GENERALIZATION_LEVELS[1]), "claim_amount_new"
    )
