"""Audit queries on the stored tables and their changes, to explain restated amounts and cleared flags."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs
from claimloom.operators.diff import find_changed_rows, build_upsert_rows
from claimloom.plans.flags import FLAG_COLUMNS
from claimloom.plans.incremental import (
    recompute_affected_rows,
    filter_sources_before,
    filter_sources_since,
)
from claimloom.plans.master import INSURER_HEADER
from claimloom.plans.warehouse import (
    CLAIMS_TABLE,
    CODES_TABLE,
    FLAGS_TABLE,
    MASTER_TABLE,
    OVERVIEW_TABLE,
    RECONCILED_TABLE,
    Warehouse,
)
from claimloom.scratch import spill_to_parquet
from claimloom.session import use_merge_settings
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store


def master_refresh_changes(
    spark: SparkSession, source_dir: str, since: date = date(2024, 9, 1)
) -> DataFrame:
    """Return the consultations added or changed by source rows dated on or after ``since``."""
    sources = SourceFolder(spark, source_dir)
    baseline = Warehouse(filter_sources_before(sources, since), Store(spark))
    baseline.rebuild(FLAGS_TABLE)
    with use_merge_settings(spark):
        recomputed = recompute_affected_rows(
            Warehouse(sources, baseline.store), filter_sources_since(sources, since)
        )
        _, rebuilt, metrics = recomputed[MASTER_TABLE]
        old, rebuilt = baseline.table(MASTER_TABLE), rebuilt.withColumnRenamed(
            INSURER_HEADER, "insurer"
        )
        return spill_to_parquet(
            _describe_changes(
                old, build_upsert_rows(old, rebuilt, metrics, ["consultation_id"])
            )
        )


def latest_master_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the consultations added or changed in the master table by the latest refresh or merge.

    Call this before publishing, which can delete the previous version needed for the comparison.
    """
    master = Store(spark, store_dir)[MASTER_TABLE]
    version = master.version()
    new = master.read(version)
    old = master.read(version - 1) if version > 1 else new.filter("false")
    return _describe_changes(
        *(df.withColumnRenamed(INSURER_HEADER, "insurer") for df in (old, new))
    )


def consultation_trace(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize all six tables per consultation id, grouping null ids together."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    count_columns = {
        RECONCILED_TABLE: "reconciled_rows",
        FLAGS_TABLE: "flag_rows",
        CODES_TABLE: "code_rows",
    }
    flag_count_expr = " + ".join(f"int({name} <=> 1)" for name in FLAG_COLUMNS)
    value_columns = {
        OVERVIEW_TABLE: ("max_trx", "success_flag"),
        CLAIMS_TABLE: ("invoice_date", "insurer", "claim_amount_new"),
        MASTER_TABLE: (
            "claim_amount_new AS master_amount",
            f"{flag_count_expr} AS master_flags",
        ),
    }
    columns = {
        name: [f"true AS {alias}"] for name, alias in count_columns.items()
    } | value_columns
    projections = (
        warehouse.table(name).selectExpr("consultation_id", *columns[name])
        for name in columns
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    )
    agg_exprs = (
        f"{'count' if name in count_columns.values() else 'max'}({name}) AS {name}"
        for name in combined.columns[1:]
    )
    return combined.groupBy("consultation_id").agg(*exprs(*agg_exprs))


def _describe_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    return find_changed_rows(old, new, ["consultation_id"]).selectExpr(
        "consultation_id",
        "change_type",
        "changed_columns",
        "old.claim_amount_new AS old_amount",
        "claim_amount_new AS new_amount",
    )
