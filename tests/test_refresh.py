import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.cli import build_parser, main
from claimloom.plans.changes import latest_master_changes
from claimloom.plans.incremental import (
    merge_increment,
    merge_since,
    filter_sources_before,
)
from claimloom.plans.refresh import master_table, refresh, refresh_with_restart
from claimloom.plans.warehouse import (
    CLAIMS_TABLE,
    TABLE_DEPENDENCIES,
    MASTER_TABLE,
    RECONCILED_TABLE,
    StaleTableError,
    Warehouse,
)
from claimloom.reports.deliveries import insurer_portal_export
from claimloom.reports.diagnoses import top_diagnoses_by_insurer
from claimloom.reports.insurers import claims_rollup
from claimloom.sources.catalog import SourceError, SourceFolder, content_digests
from claimloom.sources.store import Store, Table
from claimloom.specification import load_specification
from tests.builders import (
    utc_timestamp,
    day,
    make_df,
    make_invoice_line,
    collect_sorted,
    success,
    visit,
    write_sources,
)
from tests.comparison import assert_matches_sql


def assert_all_tables_current(spark, source_dir, store_dir):
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    for name in TABLE_DEPENDENCIES:
        assert warehouse.store[name].note() == warehouse.source_state
        assert_matches_sql(warehouse.table(name), load_specification(name), source_dir)


def test_restart_skips_completed_tables_and_new_run_rebuilds_them(
    spark, tiny_dir, tmp_path
):
    store = Store(spark, tmp_path)
    counts_df = refresh_with_restart(spark, tiny_dir, tmp_path)
    assert_matches_sql(counts_df, load_specification("refreshed_row_counts"), tiny_dir)
    assert [store[name].version() for name in TABLE_DEPENDENCIES] == [1] * 6

    rerun_counts_df = refresh(
        spark, tiny_dir, tmp_path, "next run", stop_after=RECONCILED_TABLE
    )
    assert [store[name].version() for name in TABLE_DEPENDENCIES] == [2, 1, 1, 1, 1, 1]
    assert collect_sorted(rerun_counts_df) == collect_sorted(
        counts_df.filter(f"table_name = '{RECONCILED_TABLE}'")
    )


def test_invalid_sources_fail_validation_before_any_write(spark, tmp_path):
    source_dir = tmp_path / "sources"
    store_dir = tmp_path / "store"
    source_dir.mkdir()
    pq.write_table(pa.table({"id": ["1"]}), source_dir / "prescription.parquet")
    with pytest.raises(SourceError) as exc_info:
        refresh(spark, source_dir, store_dir)
    assert "table discharge cannot be read" in str(exc_info.value)
    assert "prescription.id is string, not bigint" in str(exc_info.value)
    assert "prescription.consult_id is missing" in str(exc_info.value)
    assert not store_dir.exists()


def test_empty_sources_produce_empty_tables(spark, tmp_path):
    counts_df = refresh(spark, write_sources(tmp_path / "sources"), tmp_path / "store")
    assert collect_sorted(counts_df) == sorted(
        (name, 0, 0, 0) for name in TABLE_DEPENDENCIES
    )


def test_merge_matches_full_rebuild_across_legacy_cutoff(spark, tiny_dir, tmp_path):
    since = date(2023, 6, 1)
    earlier_sources = filter_sources_before(SourceFolder(spark, tiny_dir), since)
    stale_warehouse = Warehouse(earlier_sources, Store(spark, tmp_path))
    for name in TABLE_DEPENDENCIES:
        stale_warehouse.rebuild(name)
    merge_since(spark, tiny_dir, tmp_path, since)
    assert_all_tables_current(spark, tiny_dir, tmp_path)


def test_merge_rewrites_only_affected_rows(spark, tmp_path):
    # Patients 1, 2 and 3 each have three claims on one day. The claim on consultation 40
    # belongs to another consultation.
    consultation_ids = [
        10 * patient_id + n for patient_id in (1, 2, 3) for n in range(3)
    ]
    visits = [
        visit(consultation_id, patient=consultation_id // 10)
        for consultation_id in (*consultation_ids, 40)
    ]
    discharges = [*map(success, consultation_ids), success(40, old_consultation_id=900)]
    reassigned_visit = visit(
        10, patient=5, ingest_date=day(20), updated_at=utc_timestamp(20)
    )
    newly_mapped_visit = visit(50, on=20, patient=None, old_consult_id=900)
    before_dir = write_sources(
        tmp_path / "before", consultation=visits, discharge=discharges
    )
    after_dir = write_sources(
        tmp_path / "after",
        consultation=[*visits, reassigned_visit, newly_mapped_visit],
        discharge=discharges,
        invoice_line=[make_invoice_line(20, on=25)],
    )
    store_dir = tmp_path / "store"
    assert (
        master_table(spark, before_dir, store_dir)
        .filter("is_consult_in_a_day = 1")
        .count()
        == 9
    )

    merged_df = merge_since(spark, after_dir, store_dir, day(20))
    assert_matches_sql(merged_df, load_specification("master_table"), after_dir)
    written_df = spark.read.parquet(Store(spark, store_dir)[MASTER_TABLE].folders()[-1])
    affected_keys = [
        (consultation_id,) for consultation_id in (10, 11, 12, 20, 21, 22, 40, 50)
    ]
    assert collect_sorted(written_df, "consultation_id") == affected_keys
    assert (
        collect_sorted(latest_master_changes(spark, store_dir), "consultation_id")
        == affected_keys
    )

    merge_since(spark, after_dir, store_dir, day(20))
    assert latest_master_changes(spark, store_dir).count() == 0


def test_merge_enforces_stored_cutoff_and_downstream_jobs_agree(spark, tmp_path):
    claim_fields = {"payor_name": "Acme", "icdx": "Q11"}
    before_dir = write_sources(
        tmp_path / "before",
        consultation=[visit(1)],
        discharge=[success(1, **claim_fields)],
    )
    after_dir = write_sources(
        tmp_path / "after",
        consultation=[visit(1), visit(2, on=60, old_consult_id=900)],
        discharge=[
            success(1, **claim_fields),
            success(None, on=60, old_consultation_id=900, **claim_fields),
        ],
    )
    store_dir = tmp_path / "store"
    refresh(spark, before_dir, store_dir, legacy_cutoff=day(90))
    with pytest.raises(ValueError, match="cut-off 2024-03-30"):
        merge_since(spark, after_dir, store_dir, day(60), legacy_cutoff=day(41))
    with pytest.raises(ValueError, match="merge more rows"):
        merge_since(spark, after_dir, store_dir, day(61))

    assert (
        merge_since(spark, after_dir, store_dir, day(60))
        .filter("insurer = 'ACME'")
        .count()
        == 2
    )
    assert (
        claims_rollup(spark, after_dir, store_dir)
        .filter("depth = 0")
        .first()
        .consultations
        == 2
    )
    assert collect_sorted(
        insurer_portal_export(spark, after_dir, store_dir), "row_count"
    ) == [(2,)]
    assert collect_sorted(
        top_diagnoses_by_insurer(spark, after_dir, store_dir), "consultations"
    ) == [(2,)]
    assert (
        master_table(spark, after_dir, store_dir).filter("insurer = 'ACME'").count()
        == 2
    )


def test_single_table_rebuild_does_not_use_stale_dependencies(spark, tmp_path):
    for count in (1, 2):
        source_dir = write_sources(
            tmp_path / str(count), consultation=map(visit, range(count))
        )
        assert master_table(spark, source_dir, tmp_path / "store").count() == count


def test_edited_lookup_table_blocks_merge_and_applies_on_next_rebuild(spark, tmp_path):
    def write_sources_with_alias(insurer_name):
        alias = {
            "alias_text": "Acme",
            "insurance_name": insurer_name,
            "sheet": "old_name",
        }
        claim_tables = {
            "consultation": [visit(1)],
            "discharge": [success(1, payor_name="Acme")],
        }
        return write_sources(
            tmp_path / insurer_name, insurer_alias=[alias], **claim_tables
        )

    before_dir, after_dir = map(write_sources_with_alias, ("APEX", "ZENITH"))
    store_dir = tmp_path / "store"
    assert collect_sorted(master_table(spark, before_dir, store_dir), "insurer") == [
        ("APEX",)
    ]
    with pytest.raises(ValueError, match="insurer_alias has been edited"):
        merge_since(spark, after_dir, store_dir, day(2))
    assert collect_sorted(master_table(spark, after_dir, store_dir), "insurer") == [
        ("ZENITH",)
    ]


def test_content_digests_depend_on_values_but_not_row_order(spark):
    rows = [("a", None), ("b", "c")]
    variants = {
        "first": rows,
        "reordered": rows[::-1],
        "shifted": [(None, "a"), rows[1]],
        "repeated": [*rows, rows[0], rows[0]],
        "empty": [],
    }
    tables = {
        name: make_df(spark, "x string, y string", data)
        for name, data in variants.items()
    }
    digests = content_digests(tables)
    assert digests["first"] == digests["reordered"] and len(set(digests.values())) == 4


def test_interrupted_merge_is_detected_and_can_be_retried(spark, tmp_path, monkeypatch):
    # The late-arriving rows reassign one of three claims to another patient and map a
    # discharge with a null ID to a consultation.
    initial_rows = {"consultation": [visit(n) for n in (1, 2, 3)], "prescription": []}
    late_rows = {
        "consultation": [
            visit(1, patient=2, updated_at=utc_timestamp(2), old_consult_id=900)
        ],
        "prescription": [{"id": 1, "consult_id": 3}],
    }
    discharges = [
        *map(success, (1, 2, 3)),
        success(None, old_consultation_id=900, icdx="Q11"),
    ]
    store_dir = tmp_path / "store"
    original_upsert = Table.upsert
    refresh(
        spark,
        write_sources(tmp_path / "before", discharge=discharges, **initial_rows),
        store_dir,
    )
    all_rows = {name: initial_rows[name] + late_rows[name] for name in late_rows}
    after_dir = write_sources(tmp_path / "after", discharge=discharges, **all_rows)
    late_sources = SourceFolder(spark, write_sources(tmp_path / "late", **late_rows))
    increment = {name: late_sources[name] for name in late_rows}

    def failing_upsert(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        if CLAIMS_TABLE in table.folders()[0]:
            raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="connection lost"
    ):
        patched.setattr(Table, "upsert", failing_upsert)
        merge_increment(Warehouse.open(spark, after_dir, store_dir), increment)
    with pytest.raises(StaleTableError, match="finish the refresh or merge"):
        Warehouse.open(spark, after_dir, store_dir).table(MASTER_TABLE)
    merge_increment(Warehouse.open(spark, after_dir, store_dir), increment)
    assert_all_tables_current(spark, after_dir, store_dir)


def test_reconciliation_scans_wide_columns_once_per_feed_row(spark, tiny_dir, capsys):
    Warehouse.open(spark, tiny_dir).table(RECONCILED_TABLE).explain("formatted")
    plan = capsys.readouterr().out
    scans = [
        node for node in plan.split("\n\n") if "ReadSchema" in node and "icdx" in node
    ]
    filter_patterns = (
        r"NOT \(feed#\d+ = invoice_line",
        r", \(feed#\d+ = invoice_line",
        r"IsNull\(consult",
    )
    assert len(scans) == 3 and "ExistingRDD" not in plan
    assert [
        sum(bool(re.search(pattern, scan)) for scan in scans)
        for pattern in filter_patterns
    ] == [1, 1, 1]


def test_merge_requires_existing_table(spark, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="run a refresh first"):
        merge_since(spark, tiny_dir, tmp_path, day(1))


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "ageing")
    main(["unbilled_ageing", "--source-dir", tiny_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), load_specification("unbilled_ageing"), tiny_dir
    )


def test_cli_parses_option_types():
    argv = [
        "merge_since",
        "--source-dir",
        "a",
        "--store-dir",
        "b",
        "--since",
        "2024-01-02",
    ]
    assert build_parser().parse_args(argv).since == day(2)
    assert "keep_flags_current" in build_parser().format_help()
