"""Jobs that rebuild the six derived tables, individually or as a full refresh."""

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import literal
from claimloom.plans.warehouse import (
    CLAIMS_TABLE,
    CODES_TABLE,
    FLAGS_TABLE,
    TABLE_DEPENDENCIES,
    MASTER_TABLE,
    OVERVIEW_TABLE,
    RECONCILED_TABLE,
    Warehouse,
)
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.store import Store


def discharge_and_invoice(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    legacy_cutoff: date | None = None,
) -> DataFrame:
    """Rebuild the table of insurer decisions joined with invoice lines by consultation."""
    return _rebuild_table(
        Warehouse.open(spark, source_dir, store_dir, legacy_cutoff), RECONCILED_TABLE
    )


def consult_and_order(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of consultations with order, payer, patient history and funnel flags."""
    return _rebuild_table(Warehouse.open(spark, source_dir, store_dir), OVERVIEW_TABLE)


def consultation_claims(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of consultations with their latest claim, its valuation and insurer."""
    return _rebuild_table(Warehouse.open(spark, source_dir, store_dir), CLAIMS_TABLE)


def fraud_flagging(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of successful claims flagged by the three fraud rules."""
    return _rebuild_table(Warehouse.open(spark, source_dir, store_dir), FLAGS_TABLE)


def master_table(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard table of all consultations with order, claim, insurer and flags."""
    return _rebuild_table(Warehouse.open(spark, source_dir, store_dir), MASTER_TABLE)


def clean_diagnosis_codes(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the codes table by exploding free-text diagnosis lists to one clean code per row."""
    return _rebuild_table(Warehouse.open(spark, source_dir, store_dir), CODES_TABLE)


def refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    run_id: str | None = None,
    stop_after: str | None = None,
    legacy_cutoff: date | None = None,
) -> DataFrame:
    """Validate the sources, rebuild all derived tables in dependency order, and return row counts.

    Rerunning with the same ``run_id`` resumes after the last completed table, whether the run
    failed or was stopped by ``stop_after``. If ``legacy_cutoff`` is omitted, the store keeps its
    existing cutoff.
    """
    table_names = list(TABLE_DEPENDENCIES)
    if stop_after is not None:
        table_names = table_names[: table_names.index(stop_after) + 1]
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, store_dir)
    sources.check()
    warehouse = Warehouse(sources, store, legacy_cutoff)
    for name in table_names:
        warehouse.rebuild(name, run_id)
    return reduce(
        DataFrame.union, (_row_counts(name, store[name].read()) for name in table_names)
    )


def refresh_with_restart(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    stop_after: str = CLAIMS_TABLE,
) -> DataFrame:
    """Test recovery by stopping a refresh partway and resuming it, then return row counts."""
    store_dir = Store(spark, store_dir).path
    run_id = uuid4().hex
    refresh(spark, source_dir, store_dir, run_id, stop_after)
    return refresh(spark, source_dir, store_dir, run_id)


def _rebuild_table(warehouse: Warehouse, name: str) -> DataFrame:
    warehouse.rebuild(name)
    return warehouse.table(name)


def _row_counts(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{literal(name)} AS table_name",
        "count(*) AS row_count",
        "count(DISTINCT consultation_id) AS consultations",
        "count_if(consultation_id IS NULL) AS null_id_rows",
    )
