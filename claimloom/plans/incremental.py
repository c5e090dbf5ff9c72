"""Incrementally update all stored tables without a full refresh."""

from collections import ChainMap
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import column_list, literal
from claimloom.operators.diff import find_changed_keys, build_upsert_rows
from claimloom.operators.joins import bucket_join, semi_join, anti_join
from claimloom.operators.reconcile import remap_legacy_ids
from claimloom.operators.skipping import IdRanges, bloom_prefilter
from claimloom.plans.consultations import (
    HISTORY_COLUMNS,
    consultation_overview,
    patient_histories,
    with_insurance_payload,
    with_patient_history,
    parse_profile_payload,
)
from claimloom.plans.diagnoses import clean_codes
from claimloom.plans.feeds import (
    spill_partitioned_by_feed,
    legacy_id_map,
    join_feeds,
    stack_feeds,
)
from claimloom.plans.flags import (
    FLAG_INPUT_COLUMNS,
    flag_claims,
    format_flag_report,
    screening_events,
    with_flags,
)
from claimloom.plans.master import attach_claims, build_master_table
from claimloom.plans.warehouse import (
    CLAIMS_TABLE,
    CODES_TABLE,
    FLAGS_TABLE,
    MASTER_TABLE,
    OVERVIEW_TABLE,
    RECONCILED_TABLE,
    Warehouse,
    to_storage_columns,
)
from claimloom.scratch import spill_to_parquet, spill_bucketed
from claimloom.session import use_merge_settings
from claimloom.sources.catalog import Tables, row_counts
from claimloom.sources.store import Table

# The source tables that an increment can append to, mapped to their date columns.
DATE_COLUMNS = {
    "consultation": "ingest_date",
    "discharge": "consultation_date",
    "invoice_line": "invoice_date",
}
# The non-feed tables that an increment can include, mapped to their consultation id columns.
_CONSULTATION_ID_COLUMNS = {
    "consultation": "id",
    "consult_order_map": "consultation_id",
    "prescription": "consult_id",
}

_MERGE_KEYS = ["consultation_id"]


class RecomputedRows(NamedTuple):
    """The affected ``ids`` of a table and their recomputed ``rows`` in the storage schema.

    Tables with one row per consultation also have ``figures``: the patient history and flags for
    these rows and for all other consultations of the same patients.
    """

    ids: DataFrame
    rows: DataFrame
    figures: DataFrame | None = None


def merge_since(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    since: date,
    legacy_cutoff: date | None = None,
) -> DataFrame:
    """Merge source rows dated on or after ``since`` into all stored tables; return the master table.

    The legacy id cutoff comes from the stored tables. Passing a different one raises an error.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir, legacy_cutoff)
    merge_increment(warehouse, filter_sources_since(warehouse.sources, since))
    return warehouse.table(MASTER_TABLE)


def merge_increment(warehouse: Warehouse, increment: Tables) -> None:
    """Update every stored table after ``increment`` has been appended to the sources.

    Only changed rows are upserted, in one atomic write per table, with the master table last.
    Until then, reading a stale table raises an error. New rows never depend on which tables are
    already updated, so the merge is idempotent and safe to retry after an interruption.
    """
    _validate_increment(warehouse, increment)
    merge_changes(warehouse, increment)


def merge_changes(warehouse: Warehouse, changed_rows: Tables) -> None:
    """Update the stored tables, assuming ``changed_rows`` holds all source inserts and deletes."""
    with use_merge_settings(warehouse.store.spark):
        for name, recomputed in recompute_affected_rows(
            warehouse, changed_rows
        ).items():
            table = warehouse.store[name]
            if table.exists():
                upserts, deleted_ids = _diff_against_stored(table, recomputed)
                table.upsert(
                    upserts, _MERGE_KEYS, clear=deleted_ids, note=warehouse.source_state
                )


def filter_sources_since(sources: Tables, day: date) -> Tables:
    """Return the consultations, discharges and invoice lines dated on or after ``day``."""
    return {
        name: sources[name].filter(f"{column} >= {literal(day)}")
        for name, column in DATE_COLUMNS.items()
    }


def filter_sources_before(sources: Tables, day: date) -> Tables:
    """Return all source tables, excluding the rows selected by ``filter_sources_since``."""
    filtered = {
        name: sources[name].filter(f"{column} IS NULL OR {column} < {literal(day)}")
        for name, column in DATE_COLUMNS.items()
    }
    return ChainMap(filtered, sources)


def recompute_affected_rows(
    warehouse: Warehouse, increment: Tables
) -> dict[str, RecomputedRows]:
    """Recompute the rows that ``increment`` may have changed in each table, in merge order.

    Consultations referenced by the increment are rebuilt from the sources, with null treated as a
    regular id. Other consultations of their previous and current patients keep their stored
    columns; only their history and flags are recomputed.
    """
    sources = warehouse.sources
    store = warehouse.store
    increment = {
        name: sources[name].limit(0) for name in DATE_COLUMNS | _CONSULTATION_ID_COLUMNS
    } | dict(increment)
    id_map = spill_to_parquet(
        legacy_id_map(sources["consultation"], warehouse.legacy_cutoff)
    )
    affected_ids = _find_affected_ids(
        sources, increment, id_map, warehouse.legacy_cutoff
    )
    affected_ids = spill_bucketed(affected_ids, *_MERGE_KEYS)
    reconciled, overview = _rebuild_consultations(sources, affected_ids, id_map)
    claims = spill_bucketed(
        attach_claims(overview, reconciled, sources["insurer_alias"]), *_MERGE_KEYS
    )
    expanded_ids = spill_bucketed(
        _expand_ids_by_patient(warehouse, affected_ids, overview), *_MERGE_KEYS
    )

    related_claims = bucket_join(
        store[CLAIMS_TABLE].read(matching=expanded_ids),
        affected_ids,
        _MERGE_KEYS,
        "anti",
    )
    visits = claims.unionByName(related_claims)
    visits = spill_to_parquet(
        visits.select(*FLAG_INPUT_COLUMNS, "created_at", "consultation_status")
    )
    flags = spill_bucketed(
        format_flag_report(flag_claims(screening_events(visits))), *_MERGE_KEYS
    )
    histories = with_patient_history(visits, patient_histories(visits))
    histories = spill_bucketed(
        histories.select(*_MERGE_KEYS, *HISTORY_COLUMNS), *_MERGE_KEYS
    )

    def build_recomputed_rows(
        name: str, rebuilt: DataFrame, metrics: DataFrame
    ) -> RecomputedRows:
        df = bucket_join(rebuilt.drop(*HISTORY_COLUMNS), histories, _MERGE_KEYS, "left")
        return RecomputedRows(
            affected_ids, to_storage_columns(name, df.select(rebuilt.columns)), metrics
        )

    codes = clean_codes(reconciled.select(*_MERGE_KEYS, "icdx"), sources["code_repair"])
    tables = {
        RECONCILED_TABLE: RecomputedRows(affected_ids, reconciled),
        CODES_TABLE: RecomputedRows(affected_ids, codes),
    }
    if store[OVERVIEW_TABLE].exists():
        tables[OVERVIEW_TABLE] = build_recomputed_rows(
            OVERVIEW_TABLE, overview, histories
        )
    return tables | {
        CLAIMS_TABLE: build_recomputed_rows(CLAIMS_TABLE, claims, histories),
        FLAGS_TABLE: RecomputedRows(expanded_ids, flags),
        MASTER_TABLE: build_recomputed_rows(
            MASTER_TABLE,
            build_master_table(claims, flags),
            with_flags(histories, flags),
        ),
    }


def _diff_against_stored(
    table: Table, recomputed: RecomputedRows
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert into a stored table and the ids to delete from it."""
    ids, rows, metrics = recomputed
    stored = table.read(matching=ids)
    if metrics is None:
        changed_keys = spill_to_parquet(find_changed_keys(stored, rows, _MERGE_KEYS))
        upserts = semi_join(rows, changed_keys, _MERGE_KEYS, nulls_match=True)
        return upserts, anti_join(changed_keys, rows, _MERGE_KEYS, nulls_match=True)
    upserts = build_upsert_rows(table.read(), rows, metrics, _MERGE_KEYS)
    return upserts, bucket_join(stored.select(_MERGE_KEYS), rows, _MERGE_KEYS, "anti")


def _validate_increment(warehouse: Warehouse, increment: Tables) -> None:
    """Raise if merging ``increment`` would give a different result than a full refresh."""
    if not warehouse.store[MASTER_TABLE].exists():
        raise FileNotFoundError(
            f"{warehouse.store.path} has no {MASTER_TABLE} yet; run a refresh first"
        )
    current_state = warehouse.source_state
    increment_counts = row_counts(increment)
    for name, stored_state in warehouse.stored_states().items():
        if stored_state["legacy_cutoff"] != current_state["legacy_cutoff"]:
            raise ValueError(
                f"{name} was built with the legacy cut-off {stored_state['legacy_cutoff']}"
            )
        for sheet, digest in stored_state.get("sheets", {}).items():
            if digest != current_state["sheets"].get(sheet, digest):
                raise ValueError(
                    f"{sheet} has been edited since {name} was stored; run a refresh"
                )
        for source in (
            DATE_COLUMNS.keys()
            & stored_state["rows"].keys()
            & current_state["rows"].keys()
        ):
            row_delta = current_state["rows"][source] - stored_state["rows"][source]
            if not 0 <= row_delta <= increment_counts.get(source, 0):
                raise ValueError(
                    f"{source} has changed by {row_delta} rows since {name} was stored, but the "
                    f"increment holds {increment_counts.get(source, 0)}; merge more rows or run a refresh"
                )


def _find_affected_ids(
    sources: Tables, increment: Tables, id_map: DataFrame, legacy_cutoff: date
) -> DataFrame:
    """Return the consultation ids with a new version, order or prescription, or changed feed rows."""
    new_feed_rows = remap_legacy_ids(stack_feeds(increment), id_map, "consultation_id")
    # A new legacy id mapping reassigns existing feed rows, so their original id is affected too.
    new_mappings = legacy_id_map(increment["consultation"], legacy_cutoff)
    candidates = bloom_prefilter(stack_feeds(sources), new_mappings, ["legacy_id"])
    reassigned = semi_join(candidates, new_mappings, ["legacy_id"])
    referenced_ids = (
        increment[name].select(key) for name, key in _CONSULTATION_ID_COLUMNS.items()
    )
    return reduce(
        DataFrame.union,
        [
            new_feed_rows.select(_MERGE_KEYS),
            reassigned.select("own_id"),
            *referenced_ids,
        ],
    ).distinct()


def _expand_ids_by_patient(
    warehouse: Warehouse, affected_ids: DataFrame, overview: DataFrame
) -> DataFrame:
    """Expand ``affected_ids`` to all consultations of the patients linked to them in any table."""
    tables = (
        warehouse.store[name] for name in (OVERVIEW_TABLE, CLAIMS_TABLE, MASTER_TABLE)
    )
    stored_rows = [
        bucket_join(table.read(), affected_ids, _MERGE_KEYS, "semi")
        for table in tables
        if table.exists()
    ]
    profile_ids = reduce(
        DataFrame.union, (df.select("profile_id") for df in (overview, *stored_rows))
    )
    patients = spill_to_parquet(profile_ids.distinct())
    patient_claims = semi_join(
        warehouse.store[CLAIMS_TABLE].read(), patients, ["profile_id"]
    )
    return patient_claims.select(_MERGE_KEYS).union(affected_ids).dropna().distinct()


def _rebuild_consultations(
    sources: Tables, affected_ids: DataFrame, id_map: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the reconciled rows and overview for ``affected_ids``. Patient histories are incomplete."""
    id_ranges = IdRanges(affected_ids, "consultation_id")

    def filter_to_affected(df: DataFrame, key: str) -> DataFrame:
        candidates = bloom_prefilter(
            df.filter(id_ranges.contain(key)), affected_ids.toDF(key), [key]
        )
        return semi_join(candidates, affected_ids.toDF(key), [key], nulls_match=True)

    filtered_sources = {
        name: spill_to_parquet(filter_to_affected(sources[name], key))
        for name, key in _CONSULTATION_ID_COLUMNS.items()
    }
    mappings = spill_to_parquet(filter_to_affected(id_map, "current_id"))
    in_legacy_range = IdRanges(mappings, "legacy_id").contain("legacy_id")
    feed_rows = stack_feeds(sources).filter(
        f"{id_ranges.contain('own_id')} OR {in_legacy_range}"
    )
    remapped = remap_legacy_ids(
        _find_candidate_feed_rows(feed_rows, affected_ids, mappings, id_map),
        id_map,
        "consultation_id",
    )
    remapped = semi_join(remapped, affected_ids, _MERGE_KEYS, nulls_match=True)
    reconciled = spill_to_parquet(join_feeds(spill_partitioned_by_feed(remapped)))
    pruned_sources = ChainMap(
        filtered_sources, _prune_lookup_tables(sources, filtered_sources), sources
    )
    return reconciled, spill_bucketed(
        consultation_overview(pruned_sources, reconciled), *_MERGE_KEYS
    )


def _find_candidate_feed_rows(
    feed_rows: DataFrame, ids: DataFrame, mappings: DataFrame, id_map: DataFrame
) -> DataFrame:
    """Return all feed rows that remap to one of ``ids``, plus a few false positives.

    ``mappings`` is the subset of ``id_map`` that maps to those ids. A row's ``own_id`` applies only
    if its legacy id is unmapped, so a null id does not select every row that has only a legacy id.
    """
    own_id_matches = bloom_prefilter(feed_rows, ids.toDF("own_id"), ["own_id"])
    unmapped_ids = anti_join(
        own_id_matches.select("legacy_id").dropna(), id_map, ["legacy_id"]
    )
    legacy_ids = spill_to_parquet(unmapped_ids.union(mappings.select("legacy_id")))
    legacy_id_matches = bloom_prefilter(
        feed_rows.filter("legacy_id IS NOT NULL"), legacy_ids, ["legacy_id"]
    )
    return own_id_matches.filter("legacy_id IS NULL").union(legacy_id_matches)


def _prune_lookup_tables(sources: Tables, filtered_sources: Tables) -> Tables:
    """Bloom-filter the large lookup tables by the join keys referenced in ``filtered_sources``."""
    parsed = parse_profile_payload(
        with_insurance_payload(filtered_sources["consultation"])
    )
    codes = spill_to_parquet(parsed.selectExpr("member_code", "profile_code AS code"))
    keys_by_table = {
        "insured_member": codes.select("member_code"),
        "patient_profile": codes.select("code"),
        "medicine_order": filtered_sources["consult_order_map"].selectExpr(
            "order_id AS id"
        ),
    }
    return {
        name: bloom_prefilter(sources[name], keys, keys.columns)
        for name, keys in keys_by_table.items()
    }
