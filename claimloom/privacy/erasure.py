"""Erase the consultations and claims of patients whose profile was deleted."""

from collections import ChainMap
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.files import Folder
from claimloom.functions.sql import literal
from claimloom.operators.joins import semi_join, anti_join
from claimloom.operators.skipping import bloom_prefilter
from claimloom.plans.consultations import parse_profile_payload
from claimloom.plans.feeds import FEED_ID_COLUMNS
from claimloom.plans.incremental import merge_changes
from claimloom.plans.publication import (
    PUBLISHED_FOLDER,
    vacuum_store,
    get_publish_target,
)
from claimloom.plans.warehouse import (
    CLAIMS_TABLE,
    TABLE_DEPENDENCIES,
    Warehouse,
    to_storage_columns,
)
from claimloom.reports.deliveries import (
    PORTAL_FOLDER,
    deliver_claims,
    list_delivered_recipients,
)
from claimloom.scratch import spill_to_parquet
from claimloom.sources.catalog import SourceFolder, Tables
from claimloom.sources.store import Store

ERASURE_RECORD_TABLE = "erasure_record"

# Stored source tables, mapped to their consultation id and legacy id columns. Consultations are
# erased last so that a restarted run finds the same ids.
_STORED_SOURCE_ID_COLUMNS = {
    **FEED_ID_COLUMNS,
    "consult_order_map": ("consultation_id", "old_consult_id"),
    "prescription": ("consult_id", None),
    "consultation": ("id", None),
}
_UNFINISHED = "unfinished"


class IncompleteErasureError(RuntimeError):
    """Raised when erased rows may remain in superseded ``folders`` written by an earlier run."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"remove these folders and run the erasure again: {' '.join(folders)}"
        )
        self.folders = folders


def deleted_patient_erasure(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Erase deleted patients from the store's copies of the sources and from all derived tables.

    Missing copies and derived tables are created first; the source folder is never modified.
    Published tables and deliveries are regenerated, but tables written by other jobs are not.
    Returns each table's row count before and after, also stored as ``erasure_record``.

    The job vacuums the superseded files it wrote itself. If any remain from earlier runs, it raises
    ``IncompleteErasureError`` listing their folders. Remove them and rerun the job; like any
    interrupted erasure, it then resumes and completes.
    """
    sources = SourceFolder(spark, source_dir)
    store = Store(spark, store_dir)
    audit_table = store[ERASURE_RECORD_TABLE]
    is_new_store = not any(
        store[name].exists() for name in (ERASURE_RECORD_TABLE, *TABLE_DEPENDENCIES)
    )
    if not audit_table.written_by(_UNFINISHED):
        for name in _STORED_SOURCE_ID_COLUMNS:
            if not store[name].exists():
                store[name].replace(sources[name])
        initial_warehouse = _build_warehouse_from_copies(sources, store)
        for name in TABLE_DEPENDENCIES:
            if not store[name].exists():
                initial_warehouse.rebuild(name)
        audit_table.replace(_count_stored_rows(store, "rows_before"), _UNFINISHED)

    erasure_ids_df = spill_to_parquet(
        find_versions_to_erase(_build_warehouse_from_copies(sources, store).sources)
    )
    deleted_rows = _erase_from_copies(store, erasure_ids_df)
    _refresh_derived_tables(
        _build_warehouse_from_copies(sources, store),
        deleted_rows if is_new_store else None,
    )
    if remaining_folders := vacuum_store(store):
        raise IncompleteErasureError([folder.path for folder in remaining_folders])
    counts_df = audit_table.read().join(
        _count_stored_rows(store, "rows_after"), "table_name"
    )
    return store.publish(ERASURE_RECORD_TABLE, counts_df)


def find_versions_to_erase(sources: Tables) -> DataFrame:
    """Return ``id`` and ``old_consult_id`` for all versions of the consultations to erase.

    A consultation is erased if any version references a deleted profile, either by id or by profile
    code. Codes that also belong to an existing profile are ignored.
    """
    consultations_df = sources["consultation"]
    profiles_df = sources["patient_profile"]
    versions_df = spill_to_parquet(
        parse_profile_payload(consultations_df).selectExpr(
            "id", "patient_profile_id", "nullif(profile_code, '') AS code"
        )
    )
    with_profile_df = versions_df.filter("patient_profile_id IS NOT NULL")
    profile_ids_df = profiles_df.selectExpr("id AS patient_profile_id")
    orphaned_df = spill_to_parquet(
        anti_join(with_profile_df, profile_ids_df, ["patient_profile_id"])
    )
    deleted_codes_df = anti_join(
        orphaned_df.select("code").dropna().distinct(), profiles_df, ["code"]
    )
    deleted_codes_df = spill_to_parquet(deleted_codes_df)
    code_matches_df = semi_join(
        bloom_prefilter(versions_df, deleted_codes_df, ["code"]),
        deleted_codes_df,
        ["code"],
    )
    erasure_ids_df = spill_to_parquet(orphaned_df.union(code_matches_df).select("id"))
    candidates_df = bloom_prefilter(
        consultations_df.select("id", "old_consult_id"), erasure_ids_df, ["id"]
    )
    return semi_join(candidates_df, erasure_ids_df, ["id"]).distinct()


def _build_warehouse_from_copies(sources: Tables, store: Store) -> Warehouse:
    return Warehouse(
        ChainMap(
            {name: store[name].read() for name in _STORED_SOURCE_ID_COLUMNS}, sources
        ),
        store,
    )


def _erase_from_copies(store: Store, erasure_ids_df: DataFrame) -> Tables:
    """Delete and return the matching rows, which stay readable until the store is vacuumed."""
    deleted_rows = {}
    for name, id_columns in _STORED_SOURCE_ID_COLUMNS.items():
        column_pairs = zip(id_columns, erasure_ids_df.columns)
        ids_by_column = {
            column: erasure_ids_df.select(key).toDF(column)
            for column, key in column_pairs
            if column
        }
        unaffected_df = store[name].read()
        candidate_dfs = []
        for column, ids_df in ids_by_column.items():
            candidate_dfs.append(
                bloom_prefilter(unaffected_df, ids_df.dropna(), [column])
            )
            unaffected_df = bloom_prefilter(
                unaffected_df, ids_df.dropna(), [column], "anti"
            )
        remaining_df = reduce(DataFrame.union, candidate_dfs)
        matched_dfs = []
        for column, ids_df in ids_by_column.items():
            matched_dfs.append(semi_join(remaining_df, ids_df, [column]))
            remaining_df = anti_join(remaining_df, ids_df, [column])
        store[name].replace(unaffected_df.union(remaining_df))
        deleted_rows[name] = reduce(DataFrame.union, matched_dfs)
    return deleted_rows


def _refresh_derived_tables(warehouse: Warehouse, deleted_rows: Tables | None) -> None:
    """Rewrite all derived tables, merging incrementally if ``deleted_rows`` is the only change.

    Tables written by another run may be stale in other ways, so they are fully rebuilt.
    """
    root = Folder(warehouse.store.spark, warehouse.store.path)
    if deleted_rows:
        merge_changes(warehouse, deleted_rows)
    rewrite_table = warehouse.compact if deleted_rows else warehouse.rebuild
    for name in TABLE_DEPENDENCIES:
        rewrite_table(name)
    if root.has(PUBLISHED_FOLDER):
        for name in TABLE_DEPENDENCIES:
            df = to_storage_columns(name, warehouse.table(name))
            get_publish_target(warehouse.store, PUBLISHED_FOLDER, name).publish(df)
    if root.has(PORTAL_FOLDER):
        deliver_claims(
            warehouse.table(CLAIMS_TABLE),
            warehouse.store,
            list_delivered_recipients(warehouse.store),
        )


def _count_stored_rows(store: Store, count_column: str) -> DataFrame:
    count_dfs = (
        store[name]
        .read()
        .selectExpr(f"{literal(name)} AS table_name", f"count(*) AS {count_column}")
        for name in (*_STORED_SOURCE_ID_COLUMNS, *TABLE_DEPENDENCIES)
    )
    return reduce(DataFrame.union, count_dfs)
