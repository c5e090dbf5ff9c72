"""Tests for published output as seen by external readers, and for files left on disk."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimloom import files
from claimloom.files import Folder
from claimloom.plans.incremental import merge_since
from claimloom.plans.publication import (
    get_publish_target,
    publish_dashboards,
    superseded_folders,
)
from claimloom.plans.refresh import refresh
from claimloom.plans.warehouse import TABLE_DEPENDENCIES, MASTER_TABLE, RECONCILED_TABLE
from claimloom.privacy.erasure import IncompleteErasureError, deleted_patient_erasure
from claimloom.privacy.extract import generalize_claims
from claimloom.reports.deliveries import insurer_portal_export
from claimloom.sources.store import Store, Table
from claimloom.specification import load_specification
from tests.builders import (
    day,
    make_df,
    make_invoice_line,
    collect_sorted,
    success,
    visit,
    write_sources,
)
from tests.comparison import assert_matches_sql, assert_same_table, run_sql


def read_all_cells(directory):
    """Return the contents of all Parquet files under a directory as a single string."""
    tables = (
        pq.ParquetFile(path).read()
        for path in directory.rglob("*.parquet")
        if path.is_file()
    )
    return " ".join(str(table.to_pylist()) for table in tables)


def test_merged_tables_are_published_as_plain_parquet_at_stable_paths(spark, tmp_path):
    discharges = [
        success(1, payor_name="Acme", icdx="Q11, Q11"),
        success(None, icdx="X40"),
    ]
    before_dir = write_sources(
        tmp_path / "before", consultation=[visit(1)], discharge=discharges
    )
    after_dir = write_sources(
        tmp_path / "after",
        consultation=[visit(1), visit(2, on=20)],
        discharge=discharges,
        invoice_line=[make_invoice_line(1, on=20), make_invoice_line(None, on=21)],
    )
    store_dir = tmp_path / "store"
    refresh(spark, before_dir, store_dir)
    assert (MASTER_TABLE, 1, 1, 0) in collect_sorted(
        publish_dashboards(spark, before_dir, store_dir)
    )
    merge_since(spark, after_dir, store_dir, day(20))
    assert (
        collect_sorted(
            publish_dashboards(spark, after_dir, store_dir), "superseded_files"
        )
        == [(0,)] * 6
    )

    assert not list((store_dir / "_retired").rglob("*.parquet"))
    for name in TABLE_DEPENDENCIES:
        actual = pq.read_table(store_dir / "published" / name)
        if name == MASTER_TABLE:
            actual = actual.rename_columns({"Insurance Name": "insurer"})
        assert_same_table(actual, run_sql(load_specification(name), after_dir))


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2])
def test_interrupted_publish_preserves_unmanaged_files(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    publish_target = get_publish_target(Store(spark, tmp_path), "published", "numbers")
    original_move_to = Folder.move_to
    completed_moves = []
    unmanaged_file = tmp_path / "published" / "numbers" / "_notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("kept")
    publish_target.publish(spark.range(3))

    def failing_move_to(folder, target):
        if len(completed_moves) == moves_before_the_stop:
            raise OSError("connection lost")
        completed_moves.append(original_move_to(folder, target))

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="connection lost"
    ):
        patched.setattr(Folder, "move_to", failing_move_to)
        publish_target.publish(spark.range(4))
    publish_target.publish(spark.range(5))
    assert publish_target.free() == [] and unmanaged_file.read_text() == "kept"
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 5
    )


def test_superseded_files_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    for row_count in (1, 20, 300):
        store["numbers"].replace(spark.range(row_count))
        get_publish_target(store, "published", "numbers").publish(
            spark.range(row_count)
        )
        if row_count == 1:
            monkeypatch.setattr(files, "_OWN_NAMES", set())
    superseded = collect_sorted(superseded_folders(spark, tmp_path))
    assert [pq.read_table(folder).num_rows for (folder,) in superseded] == [1, 1]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 602
    )


@pytest.fixture
def sources_with_a_deleted_patient(tmp_path):
    """Write sources in which patient 9 has no profile and their data is marked with 'Gone'."""

    def make_profile_data(code, name):
        return {
            "patient_profile_data": json.dumps({"profile_code": code, "name": name})
        }

    return write_sources(
        tmp_path / "sources",
        patient_profile=[{"id": 1, "code": "p1"}],
        consultation=[
            visit(1, **make_profile_data("p1", "Stays")),
            visit(2, patient=9, old_consult_id=902, **make_profile_data("p9", "Gone")),
            visit(2, on=5, **make_profile_data("", "Gone")),
            visit(3, patient=None, **make_profile_data("p9", "Gone")),
            visit(4, patient=9, **make_profile_data("p1", "Gone")),
            visit(5, patient=None, **make_profile_data("", "Stays")),
        ],
        discharge=[
            success(1),
            success(1),
            success(None),
            success(3, payor_name="Gone"),
        ],
        invoice_line=[
            make_invoice_line(1, old_consult_id=902, invoice="Gone"),
            make_invoice_line(5),
        ],
        consult_order_map=[
            {"old_consult_id": 902},
            {"consultation_id": 4},
            {"order_id": 7},
        ],
        prescription=[{"id": 1, "consult_id": 2}, {"id": 2}],
    )


def test_retried_erasure_removes_all_deleted_patient_data_from_store(
    spark, tmp_path, monkeypatch, sources_with_a_deleted_patient
):
    source_dir = sources_with_a_deleted_patient
    store_dir = tmp_path / "store"
    original_replace = Table.replace
    refresh(spark, source_dir, store_dir)
    publish_dashboards(spark, source_dir, store_dir)
    insurer_portal_export(spark, source_dir, store_dir)

    def failing_replace(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        if RECONCILED_TABLE in table.folders()[0]:
            raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="connection lost"
    ):
        patched.setattr(Table, "replace", failing_replace)
        deleted_patient_erasure(spark, source_dir, store_dir)
    assert "Gone" in read_all_cells(store_dir)

    counts_df = deleted_patient_erasure(spark, source_dir, store_dir)
    assert_matches_sql(
        counts_df, load_specification("deleted_patient_erasure"), source_dir
    )
    assert {("consultation", 6, 2), ("discharge", 4, 3), (MASTER_TABLE, 5, 2)} <= set(
        collect_sorted(counts_df)
    )
    assert "Gone" not in read_all_cells(store_dir) and "Stays" in read_all_cells(
        store_dir
    )
    assert "Gone" in read_all_cells(tmp_path / "sources")


def test_incomplete_erasure_error_lists_folders_from_previous_run(
    spark, tmp_path, monkeypatch, sources_with_a_deleted_patient
):
    source_dir = sources_with_a_deleted_patient
    store = Store(spark, tmp_path / "store")
    store["discharge"].replace(spark.read.parquet(f"{source_dir}/discharge.parquet"))
    previous_folders = store["discharge"].folders()
    monkeypatch.setattr(files, "_OWN_NAMES", set())
    with pytest.raises(IncompleteErasureError) as exc_info:
        deleted_patient_erasure(spark, source_dir, store.path)
    assert exc_info.value.folders == previous_folders


def test_claims_are_generalized_to_finest_k_anonymous_level(spark):
    schema = (
        "profile_id int, employer string, claim_year int, month_no int, category string"
    )
    rows = [(n, None, 2024, 1, "Q11") for n in (1, 1, 2, 3)]
    rows += [(n, None, 2024, n, "Q11") for n in (2, 3, 4)]
    rows += [(n, f"firm {n}", 2024, 1, None) for n in (1, 2, 3)]
    rows += [(n, "firm", 2024, 1, f"X{n}") for n in (1, 2, 3)]
    rows += [(n % 2, "firm", 2023, 1, "Q11") for n in range(9)]
    claims_df = make_df(spark, schema, rows).selectExpr("*", "7 AS claim_amount_new")
    assert Counter(collect_sorted(generalize_claims(claims_df, min_patients=3))) == {
        (1, None, 2024, 1, "Q11", 7): 4,
        (2, None, 2024, None, "Q11", 7): 3,
        (3, None, 2024, None, None, 7): 3,
        (4, None, 2024, None, None, 7): 3,
        (None, None, None, None, None, 7): 9,
    }
