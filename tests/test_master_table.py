"""Tests for the business rules of the wide tables, using a few synthetic consultations."""

from datetime import date

import pytest

from claimloom.plans.flags import FLAG_COLUMNS, format_flag_report
from claimloom.plans.insurers import with_insurer
from claimloom.plans.master import MASTER_COLUMNS
from claimloom.plans.refresh import discharge_and_invoice, master_table
from claimloom.plans.warehouse import CLAIMS_TABLE, MASTER_TABLE, Warehouse
from claimloom.sources.catalog import SourceFolder
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import Store
from tests.builders import (
    utc_timestamp,
    day,
    make_df,
    make_invoice_line,
    sort_nulls_first,
    collect_sorted,
    success,
    visit,
    write_sources,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        consultation=[
            visit(1, card="C1", department_id=1, old_consult_id=901),
            visit(
                1,
                updated_at=utc_timestamp(1, 3),
                consultation_status="WAITING",
                doctor_id=5,
            ),
            visit(
                2,
                patient=None,
                patient_profile_data='{"name":"Typed","profile_code":"p"}',
            ),
            visit(
                3,
                patient=None,
                patient_profile_data='{"name":"Typed"}',
                department_id=28,
            ),
            visit(4, on=41, old_consult_id=904, consultation_status="completed"),
            visit(5, created_at=utc_timestamp(1, 23)),
            *(visit(consultation_id, patient=9) for consultation_id in (6, 7, 8)),
        ],
        discharge=[
            success(77, old_consultation_id=901, rx_fee_rx_excess=30, icdx="Q11"),
            success(None, old_consultation_id=904),
            success(5, consultation_date=date(2021, 12, 31), status_discharge="Failed"),
            success(6, on=9),
            success(7, on=9, status_discharge="Unsuccessful"),
            success(8, on=9, rx_fee_rx_excess=1),
        ],
        invoice_line=[
            make_invoice_line(1, on=3, invoice="early", approve_konsul=99, icdx="X40"),
            make_invoice_line(1, on=5, invoice="late b", approve_konsul=99),
            make_invoice_line(1, on=5, invoice="late a", approve_konsul=-4),
            make_invoice_line(1, invoice_date=None, invoice="undated", icdx=""),
            make_invoice_line(404),
        ],
        consult_order_map=[{"consultation_id": 1, "order_id": n} for n in (71, 70)],
        medicine_order=[{"id": 70, "order_status": "SHIPPED"}],
        prescription=[{"id": 1, "consult_id": 2}],
        patient_profile=[
            {"id": n, "code": "p", "name": f"Registered {n}"} for n in (22, 21)
        ],
        insured_member=[{"member_code": "C1", "assigned_plan_id": n} for n in (1, 2)],
        assigned_plan=[{"id": 1, "payor_id": 101}, {"id": 2, "payor_id": 102}],
        org_unit=[
            {"id": 1, "kind": "department", "name": "General"},
            {"id": 101, "kind": "payor", "name": "Zenith"},
            {"id": 102, "kind": "payor", "name": "Acme"},
        ],
    )


@pytest.fixture(scope="module")
def store(spark, source_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    master_table(spark, source_dir, store_dir)
    return Store(spark, store_dir)


@pytest.fixture(scope="module")
def master(store):
    rows = store[MASTER_TABLE].read().collect()
    assert len(rows) == 8
    return {row.consultation_id: row for row in rows}


def test_insurer_is_stored_under_dashboard_column_name(store):
    columns = [
        name.replace("Insurance Name", "insurer")
        for name in store[MASTER_TABLE].read().columns
    ]
    assert "Insurance Name" in store[MASTER_TABLE].read().columns
    assert columns == list(MASTER_COLUMNS) and len(columns) == 52


def test_latest_version_is_not_filled_from_older_versions(master):
    assert (master[1].order_status, master[1].doctor_id) == ("COMPLETED", None)


def test_lookups_resolve_multiple_matches_to_the_minimum(master):
    assert (master[1].order_id, master[1].payor_name_plan) == (70, "Acme")
    assert (master[2].profile_id, master[2].patient_name) == ("21", "Registered 21")
    assert (master[3].profile_id, master[3].patient_name) == (None, "Typed")


def test_general_practice_requires_known_department(master):
    assert [master[n].consultation_type for n in (1, 2, 3)] == ["GP", "SP", "SP"]


def test_history_counts_only_exact_completed_status(master):
    assert (master[4].max_trx, master[4].consult_per_user) == (2, "2-3 Consults")
    assert (master[2].consult_per_user, master[3].consult_per_user) == (
        "1 Consult",
        None,
    )


def test_funnel_flags(master):
    flags = [
        (master[n].rx_flag, master[n].order_flag, master[n].success_flag)
        for n in (1, 2, 7)
    ]
    assert flags == [(1, 1, 1), (1, 0, 0), (0, 0, 1)]


def test_amount_uses_latest_invoice_line_and_all_diagnoses_are_kept(master):
    assert (master[1].invoice_id, master[1].invoice_date) == ("late a", day(5))
    assert (master[1].claim_amount_new, master[1].icdx) == (26, ",Q11,Q11,X40")
    assert (master[2].claim_amount_new, master[2].is_b2b_trx_new) == (0, 0)


def test_implausible_billing_date_falls_back_to_local_day(master):
    assert (master[5].invoice_date, master[5].is_b2b_trx_new) == (day(2), 1)


def test_flags_are_one_or_null(master):
    assert [tuple(master[n][flag] for flag in FLAG_COLUMNS) for n in (1, 6, 8)] == [
        (None, None, None),
        (1, None, None),
        (1, None, None),
    ]


def test_legacy_id_is_mapped_only_if_ingested_before_cutoff(spark, source_dir, master):
    assert master[4].status_discharge is None
    later_cutoff_df = discharge_and_invoice(spark, source_dir, legacy_cutoff=day(42))
    assert collect_sorted(
        later_cutoff_df.filter("consultation_id = 4"), "status_discharge"
    ) == [("Success",)]


def test_projection_on_unmaterialized_claims_prunes_unused_sources(
    spark, source_dir, capsys
):
    Warehouse.open(spark, source_dir).table(CLAIMS_TABLE).select(
        "profile_id", "invoice_date"
    ).explain()
    plan = capsys.readouterr().out
    assert "profile_code" in plan
    assert not any(
        column in plan for column in ("order_status", "assigned_plan_id", "alias_text")
    )


def test_sources_can_be_catalog_tables(spark, source_dir, store):
    for name, df in SourceFolder(spark, source_dir).items():
        df.createOrReplaceTempView(f"raw_{name}")
    warehouse = Warehouse(
        {name: spark.table(f"raw_{name}") for name in SCHEMAS}, Store(spark)
    )
    assert_same_rows(warehouse.table(CLAIMS_TABLE), store[CLAIMS_TABLE].read())


def test_flag_report_combines_flags_only_for_repeated_diagnosis(spark):
    schema = "consultation_id int, date date, profile_id string, "
    schema += ", ".join(f"{flag} int" for flag in FLAG_COLUMNS)
    flagged_df = make_df(
        spark, schema, [(1, day(1), "p", 1, None, 1), (2, day(1), "p", 1, 1, None)]
    )
    report = collect_sorted(
        format_flag_report(flagged_df), "consultation_id", *FLAG_COLUMNS
    )
    assert report == [(1, 1, None, 1), (2, None, 1, None), (2, 1, None, None)]


def test_insurer_resolution_precedence(spark):
    aliases = [
        ("\tAC1 ", " Acme", "payor_code"),
        ("ac1", "Zenith", "payor_code"),
        ("ZE2", "Zenith", "payor_code"),
        ("AG3", "Klaimora", "payor_code"),
        ("NO4", None, "payor_code"),
        ("Old Acme", "Acme", "old_name"),
        ("Zenith", "Acme", "old_name"),
    ]
    cases = {
        ("AC1 ", "x", "ZE2"): ("claim_code", "ACME"),
        (None, "ze2", None): ("claim_code", "ZENITH"),
        ("Acme", "x", "Ze2"): ("member_code", "ZENITH"),
        ("zenith", "x", " AC1"): ("known_name", "ZENITH"),
        ("OLD ACME", "x", None): ("old_name", "ACME"),
        ("NO4", " Santé ", None): ("payor_name", "SANTÉ"),
        ("", "ZE2", None): ("payor_name", "ZE2"),
        ("unknown", None, None): ("none", None),
        ("AG3", " Real Payer", None): ("claim_code", "REAL PAYER"),
        ("AG3", None, None): ("claim_code", None),
    }
    resolved_df = with_insurer(
        make_df(
            spark, "insurance_name string, payor_name string, payor_code string", cases
        ),
        make_df(
            spark, "alias_text string, insurance_name string, sheet string", aliases
        ),
    )
    expected = sort_nulls_first(
        claim + resolution for claim, resolution in cases.items()
    )
    assert collect_sorted(resolved_df.drop("claim_payer")) == expected
