"""Streaming job tests. Jobs restart for every input batch, so checkpoint recovery is covered too."""

import itertools
import os
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.sources.catalog import SourceFolder
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import Store, Table
from claimloom.specification import load_specification
from claimloom.streaming import claims, consultations, feeds
from claimloom.streaming.runner import Streams
from tests.builders import (
    utc_timestamp,
    day,
    make_invoice_line,
    sort_nulls_first,
    read_rows,
    collect_sorted,
    success,
    visit,
    write_rows,
    write_sources,
)
from tests.comparison import assert_matches_sql

HEADER = ",".join(SCHEMAS["invoice_line"].names)


@pytest.fixture
def open_streams(spark, tmp_path):
    def create_runner(source_dir=None, **static_tables):
        sources = SourceFolder(
            spark, source_dir or write_sources(tmp_path / "static", **static_tables)
        )
        store = Store(spark, tmp_path / "store")
        return Streams(str(tmp_path / "landing"), sources, store, state_partitions=2)

    return create_runner


@pytest.fixture
def arrive(tmp_path):
    file_counter = itertools.count()

    def write_landing_files(**tables):
        for name, rows in tables.items():
            write_rows(
                tmp_path / "landing" / name / f"{next(file_counter)}.parquet",
                name,
                rows,
            )

    return write_landing_files


@pytest.fixture
def crash_after(monkeypatch):
    """Run a job and fail it after its first call to a given write method, before the batch commits."""

    def run_with_failure(method_name, job, runner):
        original_write = getattr(Table, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("connection lost")

        with monkeypatch.context() as patcher:
            patcher.setattr(Table, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="connection lost"):
                job(runner)

    return run_with_failure


@pytest.fixture
def sheets(tmp_path):
    folder = tmp_path / "landing" / "invoice_sheet"
    folder.mkdir(parents=True)
    return folder


def test_late_older_version_does_not_overwrite_newer(open_streams, arrive, tmp_path):
    runner = open_streams()
    arrive(
        consultation=[
            visit(1, updated_at=utc_timestamp(2), doctor_id=2),
            visit(2, doctor_id=1),
        ]
    )
    consultations.keep_current_consultations(runner)
    arrive(
        consultation=[
            visit(1, doctor_id=1),
            visit(2, updated_at=utc_timestamp(3), doctor_id=3),
            visit(3),
        ]
    )
    old_mtime = utc_timestamp(1).timestamp()
    os.utime(
        tmp_path / "landing" / "consultation" / "1.parquet", (old_mtime, old_mtime)
    )
    current_df = consultations.keep_current_consultations(runner)
    assert collect_sorted(current_df, "consultation_id", "doctor_id") == [
        (1, 2),
        (2, 3),
        (3, None),
    ]


def test_payer_volume_counts_consultation_once_per_payer(
    open_streams, arrive, crash_after
):
    card_plans = [("two", 1), ("two", 2), ("two", 9), ("unplanned", 9)]
    runner = open_streams(
        insured_member=[
            {"member_code": card, "assigned_plan_id": plan} for card, plan in card_plans
        ],
        assigned_plan=[{"id": n, "payor_id": n} for n in (1, 2)],
        org_unit=[{"id": n, "kind": "payor", "name": f"P{n}"} for n in (1, 2)],
    )
    arrive(
        consultation=[
            visit(1, card="two"),
            visit(2, card="unplanned"),
            visit(3, card=""),
        ]
    )
    consultations.count_payer_volume(runner)
    arrive(
        consultation=[
            visit(1, card="two"),
            visit(2, card="other"),
            visit(4, card="two"),
        ]
    )
    crash_after("upsert", consultations.count_payer_volume, runner)
    volume = collect_sorted(consultations.count_payer_volume(runner))
    assert volume == [(day(1), None, 1), (day(1), "P1", 2), (day(1), "P2", 2)]


def test_third_same_day_consultation_raises_one_alert_even_if_late(
    open_streams, arrive
):
    runner = open_streams()
    arrive(consultation=[visit(1), visit(2), visit(2), visit(9, on=300)])
    assert consultations.alert_on_same_day(runner).count() == 0
    arrive(consultation=[visit(3)])
    assert collect_sorted(consultations.alert_on_same_day(runner), "consultations") == [
        (3,)
    ]
    arrive(consultation=[visit(4), visit(1, created_at=utc_timestamp(1, 1))])
    alerts_df = consultations.alert_on_same_day(runner)
    assert collect_sorted(alerts_df, "consultations", "unix_seconds(first_at)") == [
        (4, utc_timestamp(1, 1).timestamp())
    ]


def test_late_row_triggers_burst_alert_for_later_date(open_streams, arrive):
    runner = open_streams()
    arrive(consultation=[visit(n, on=n, department_id=1) for n in (5, 8, 20, 21)])
    assert consultations.alert_on_bursts(runner).count() == 0
    arrive(
        consultation=[visit(n, on=n, department_id=1) for n in (1, 13)]
        + [visit(2, on=20)]
    )
    assert collect_sorted(consultations.alert_on_bursts(runner)) == [(1, 1, day(8), 3)]


def test_invoice_totals_ignore_duplicates_and_recover_from_crash(
    open_streams, arrive, crash_after
):
    runner = open_streams()
    duplicated_line = make_invoice_line(
        1, invoice="A", approve_konsul=10, final_status=" rejected\n"
    )
    arrive(
        invoice_line=[
            duplicated_line,
            make_invoice_line(2, invoice_date=None, approve_obat=3),
        ]
    )
    crash_after("upsert", feeds.total_invoices, runner)
    arrive(
        invoice_line=[
            duplicated_line,
            make_invoice_line(3, on=9, invoice="A", approve_konsul=-4, approve_obat=1),
        ]
    )
    totals = collect_sorted(feeds.total_invoices(runner))
    assert totals == [(None, 1, 0, 3, 0, None), ("A", 2, 6, 1, 10, day(9))]


@pytest.mark.parametrize("interrupted_write", ["append", "upsert"])
def test_code_counts_recover_from_crash(
    open_streams, arrive, crash_after, interrupted_write
):
    runner = open_streams()
    arrive(
        discharge=[
            success(1, icdx="q11, Q11 X40"),
            success(2, icdx="fever"),
            success(3),
        ]
    )
    crash_after(interrupted_write, feeds.count_cleaned_codes, runner)
    arrive(discharge=[success(3), success(4, icdx="Q11,nan")])
    counts = collect_sorted(feeds.count_cleaned_codes(runner), "icdx", "discharges")
    assert counts == [(None, 2), ("Q11", 2), ("X40", 1)]
    assert runner.store["discharge_codes"].read().count() == 3
    assert collect_sorted(
        runner.store["uncoded_discharges"].read(), "consultation_id"
    ) == [(2,), (3,)]


def test_unmatched_row_is_retracted_when_match_arrives(
    open_streams, arrive, crash_after
):
    runner = open_streams(consultation=[visit(1, old_consult_id=901)])
    columns = ("consultation_id", "status_discharge", "invoice_id")
    arrive(
        discharge=[success(None)],
        invoice_line=[make_invoice_line(None, old_consult_id=901, invoice="A")],
    )
    unmatched = collect_sorted(claims.reconcile_claims(runner), *columns)
    assert unmatched == [(None, "Success", None), (1, None, "A")]

    arrive(
        discharge=[success(1), success(None)],
        invoice_line=[make_invoice_line(None, invoice="B")],
    )
    crash_after("append", claims.reconcile_claims, runner)
    reconciled = collect_sorted(claims.reconcile_claims(runner), *columns)
    assert reconciled == [
        (None, None, "B"),
        (None, "Success", None),
        (1, "Success", "A"),
    ]


def test_later_failed_discharge_retracts_patient_flags(open_streams, arrive):
    runner = open_streams(consultation=[visit(n, patient=n // 3) for n in range(6)])
    arrive(discharge=[success(n) for n in range(6)], invoice_line=[])
    assert claims.keep_flags_current(runner).count() == 6
    arrive(discharge=[success(0, on=2, status_discharge="Failed")])
    assert collect_sorted(claims.keep_flags_current(runner), "consultation_id") == [
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("finished_writes", [1, 2, 3])
def test_flag_batch_writes_only_changed_rows_after_crash(
    spark, open_streams, arrive, monkeypatch, finished_writes
):
    # Days 1 to 4 form a burst that flags the last three; the three claims on day 100 get the same-day flag.
    runner = open_streams(consultation=map(visit, range(8)))
    original_upsert, writes = Table.upsert, []
    first_batch = [
        success(n, on=n if n < 5 else 100, rx_fee_rx_excess=n // 5) for n in range(2, 8)
    ]
    arrive(discharge=first_batch, invoice_line=[])
    assert claims.keep_flags_current(runner).count() == 3

    def upsert_or_fail(*args, **kwargs):
        if len(writes) == finished_writes:
            raise OSError("connection lost")
        writes.append(original_upsert(*args, **kwargs))

    arrive(discharge=[success(1, on=1)])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Table, "upsert", upsert_or_fail)
        claims.keep_flags_current(runner)
    assert claims.keep_flags_current(runner).count() == 6
    last_write_df = spark.read.parquet(runner.store["current_flags"].folders()[-1])
    assert collect_sorted(last_write_df, "consultation_id") == [(2,), (3,), (4,)]


def test_flags_from_out_of_order_batches_match_full_refresh(
    open_streams, arrive, tiny_dir
):
    runner = open_streams(tiny_dir)
    rows_by_feed = {
        name: read_rows(tiny_dir, name) for name in ("discharge", "invoice_line")
    }
    for rows in rows_by_feed.values():
        random.Random(1).shuffle(rows)
    for offset in (0, 1):
        arrive(**{name: rows[offset::2] for name, rows in rows_by_feed.items()})
        flags_df = claims.keep_flags_current(runner)
    assert_matches_sql(flags_df, load_specification("merged_flags"), tiny_dir)


def test_sheet_load_preserves_text_exactly(open_streams, sheets):
    # Synthetic values that CSV readers tend to corrupt.
    texts = ["a,b", '"q" "', "\\", '\\"', "l1\nl2\r\nl3\r", " \tpad "]
    texts += ["é😀", "nan", "", "#x", "NULL"]
    cells = ['"' + text.replace('"', '""') + '"' for text in texts] + ["", " bare "]
    content = "\n".join(
        [HEADER, *(f",,,{cell},,,,,nan,nan,,,{cell}" for cell in cells)]
    )
    (sheets / "export.csv").write_bytes(content.encode())
    loaded = collect_sorted(
        feeds.load_invoice_sheets(open_streams()), "claim_id", "icdx"
    )
    assert loaded == sort_nulls_first((text, text) for text in (*texts, None, " bare "))


def test_malformed_rows_are_quarantined_and_files_load_once(open_streams, sheets):
    runner = open_streams()
    assert feeds.load_invoice_sheets(runner).count() == 0
    rows = [
        "9007199254740993.0,7,2024-02-29,good,,,,,-1.5,nan,,,",
        "1.5,,#VALUE!,two,,,,,2,,,,",
        ",,2023-02-29,day,,,,,,,,,",
        ",,,fee,,,,,1.005,,,,",
        "1,,,short",
    ]
    (sheets / "export.csv").write_bytes(
        "\r\n".join([HEADER, *rows]).encode("utf-8-sig")
    )
    for _ in range(2):
        loaded_df = feeds.load_invoice_sheets(runner)
        assert collect_sorted(
            loaded_df, "consult_id", "invoice_date", "approve_konsul", "approve_obat"
        ) == [(9007199254740993, date(2024, 2, 29), Decimal("-1.50"), None)]
    quarantined_df = runner.store[feeds.QUARANTINED_LINES_TABLE].read()
    assert collect_sorted(
        quarantined_df, "claim_id", "raw.consult_id", "consult_id", "reason"
    ) == [
        ("day", None, None, "invoice_date is not a date"),
        ("fee", None, None, "approve_konsul is not a decimal(18,2)"),
        ("short", "1", 1, "wrong number of cells"),
        ("two", "1.5", None, "consult_id is not a bigint; invoice_date is not a date"),
    ]


def test_sheet_with_mismatched_header_is_rejected_until_corrected(open_streams, sheets):
    runner = open_streams()
    row = "\n1,,,,,,,,,,,,"
    (sheets / "export.csv").write_text(
        HEADER.replace("payor,corporate", "corporate,payor") + row
    )
    (sheets / "stray.csv").write_text("name,age\nx,1")
    with pytest.raises(StreamingQueryException, match="header"):
        feeds.load_invoice_sheets(runner)
    assert not runner.store[feeds.LOADED_LINES_TABLE].exists()
    (sheets / "export.csv").write_text(HEADER + row)
    (sheets / "stray.csv").unlink()
    assert feeds.load_invoice_sheets(runner).count() == 1
