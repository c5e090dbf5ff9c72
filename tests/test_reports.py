"""Tests for approximate reports, persisted side outputs, and edge cases missing from the datasets."""

import math

import pyarrow.parquet as pq

from claimloom.billing.orphans import orphan_claims, orphan_invoice_recovery
from claimloom.billing.receivables import approx_claim_percentiles, unbilled_ageing
from claimloom.quality.ids import source_validation
from claimloom.quality.names import duplicate_patient_profiles
from claimloom.reports.activity import approx_distinct_patients
from claimloom.reports.deliveries import deliver_claims
from claimloom.screening.cards import approx_heavy_cards
from claimloom.sources.store import Store
from claimloom.specification import load_specification
from tests.builders import (
    day,
    make_df,
    make_invoice_line,
    sort_nulls_first,
    collect_sorted,
    success,
    visit,
    write_sources,
)
from tests.comparison import run_sql


def run_reference_query(name, source_dir):
    """Run the named SQL specification and return its last column, keyed by the other columns."""
    rows = (
        tuple(row.values())
        for row in run_sql(load_specification(name), source_dir).to_pylist()
    )
    return {row[:-1]: row[-1] for row in rows}


def test_approx_distinct_patients_within_tolerance(spark, large_dir):
    exact_counts = run_reference_query("distinct_patients", large_dir)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(approx_distinct_patients(spark, large_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.03 * count)
        for key, count in exact_counts.items()
    )


def test_approx_percentiles_within_rank_tolerance(spark, large_dir):
    amounts_by_group = run_reference_query("invoiced_amounts", large_dir)
    estimates = collect_sorted(approx_claim_percentiles(spark, large_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(v) for key, v in amounts_by_group.items()
    }
    for payer, year, n, *percentiles in estimates:
        for quantile, amount in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n)
            assert (
                amount in amounts_by_group[payer, year][max(min_rank - 1, 0) : max_rank]
            )


def test_approx_heavy_cards_with_small_sketch(spark, large_dir, as_on_a_cluster):
    exact_counts = {
        card: count
        for (card,), count in run_reference_query("rows_per_card", large_dir).items()
    }
    row_count = sum(exact_counts.values())
    estimates = approx_heavy_cards(
        spark, large_dir, min_share=0.005, max_error=0.002
    ).collect()
    heavy_hitters = {
        card for card, count in exact_counts.items() if count >= 0.005 * row_count
    }
    assert heavy_hitters and heavy_hitters <= {row.member_code for row in estimates}
    for card, estimate, total_rows in estimates:
        assert (
            abs(estimate - exact_counts[card]) <= 0.002 * row_count
            and total_rows == row_count
        )


def test_approx_heavy_cards_with_default_thresholds(spark, large_dir):
    exact_counts = {
        card: count
        for (card,), count in run_reference_query("rows_per_card", large_dir).items()
    }
    row_count = sum(exact_counts.values())
    estimates = {
        card: estimate
        for card, estimate, _ in approx_heavy_cards(spark, large_dir).collect()
    }
    assert {
        card for card, count in exact_counts.items() if count >= 0.0005 * row_count
    } <= estimates.keys()
    for card, estimate in estimates.items():
        assert (
            exact_counts[card] >= 0.0003 * row_count
            and abs(estimate - exact_counts[card]) <= 0.0001 * row_count
        )


def test_ageing_band_boundaries_as_of_report_date(spark, tmp_path):
    ages = {1: -1, 2: 0, 3: 30, 4: 31, 5: 90, 6: 91, 7: 365, 8: 366, 9: 5, 10: 5, 11: 5}
    source_dir = write_sources(
        tmp_path,
        discharge=[success(n, on=-age) for n, age in ages.items()]
        + [success(12, consultation_date=None)] * 2,
        invoice_line=[
            make_invoice_line(9, on=0),
            make_invoice_line(10, invoice_date=None),
            make_invoice_line(11, on=1),
        ],
    )
    band_counts = dict(
        collect_sorted(
            unbilled_ageing(spark, source_dir, day(0)), "age_band", "discharges"
        )
    )
    assert band_counts == {
        "0-30": 3,
        "31-90": 2,
        "91-365": 2,
        "over 365": 1,
        "undated": 1,
    }


def test_orphaned_claims_and_ids_are_persisted_for_review(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        consultation=[visit(1, on=60, patient=None, old_consult_id=901)],
        discharge=[
            success(1),
            success(None, old_consultation_id=901),
            success(7),
            success(7),
        ],
        invoice_line=[
            make_invoice_line(7, old_consult_id=902),
            make_invoice_line(None),
        ],
    )
    store = Store(spark, tmp_path / "store")
    orphan_claims(spark, source_dir, store.path)
    assert collect_sorted(
        store["orphan_claim_rows"].read(), "feed", "own_id", "reason"
    ) == [
        ("discharge", None, "late_legacy_id"),
        ("discharge", 7, "unknown_id"),
        ("invoice_line", None, "no_id"),
        ("invoice_line", 7, "unknown_legacy_id"),
    ]

    report = {
        row[:2]: row[2:]
        for row in collect_sorted(source_validation(spark, source_dir, store.path))
    }
    assert len(report) == 12
    assert report["discharge", "consultation_id"] == (4, 1, 1, 2)
    assert report["prescription", "consult_id"] == (0, 0, 0, 0)
    orphaned_ids = collect_sorted(
        store["dangling_ids"].read(), "source_column", "id", "row_count"
    )
    assert orphaned_ids == [
        ("consult_id", 7, 1),
        ("consultation_id", 7, 2),
        ("old_consult_id", 902, 1),
    ]


def test_invoice_recovery_deduplicates_candidates_across_both_orders(spark, tmp_path):
    consultations_by_order = {10: [1], 11: [1, 99], 12: [1, 2, 3], 13: [3, 4]}
    expected = {
        ("#10", "\t11.0 "): (1, 1),
        ("10", "010"): (1, 1),
        ("nan", "11"): (1, 1),
        ("12", "13"): (4, None),
        ("10", "13"): (3, None),
        ("10.5", "9" * 19): (0, None),
        (None, None): (0, None),
    }
    source_dir = write_sources(
        tmp_path,
        consultation=[visit(n) for n in (1, 2, 3, 4)],
        invoice_line=[
            make_invoice_line(None, order_id=first, order_id_2=second)
            for first, second in expected
        ],
        consult_order_map=[
            {"order_id": order, "consultation_id": n}
            for order in consultations_by_order
            for n in consultations_by_order[order] * 2
        ],
    )
    recovered_df = orphan_invoice_recovery(spark, source_dir)
    assert collect_sorted(
        recovered_df, "order_id", "order_id_2", "candidates", "consultation_id"
    ) == sort_nulls_first(
        order_ids + outcome for order_ids, outcome in expected.items()
    )


def test_duplicate_profiles_require_shared_account(spark, tmp_path):
    # These names are synthetic test data.
    names = {
        1: "Ana Lé",
        2: " ANA  LÉ",
        3: "Anna Le",
        4: "Ana Lé",
        5: "",
        6: None,
        7: "Bo",
    }
    patients_by_account = {1: (1, 2, 3, 5, 6, 7), 2: (1, 2), None: (1, 4)}
    source_dir = write_sources(
        tmp_path,
        consultation=[
            visit(1, patient=patient, patient_user_id=account)
            for account, patients in patients_by_account.items()
            for patient in patients
        ],
        patient_profile=[{"id": n, "name": name} for n, name in names.items()],
    )
    pairs = collect_sorted(duplicate_patient_profiles(spark, source_dir))
    assert pairs == [(1, 2, 0, 2), (1, 3, 2, 1), (2, 3, 2, 1)]


def test_delivery_partitions_by_recipient_and_supports_redelivery(spark, tmp_path):
    insurers = ["A/B", "A B", "A,B", "SANTÉ", "SANTÈ", "007", "..", "L" * 400, "", None]
    schema = (
        "insurer string, is_b2b_trx_new int, claim_amount_new int, invoice_date date"
    )
    claims_df = make_df(
        spark,
        schema,
        [(name, n % 2, 5, day(n)) for name in insurers for n in (1, 2, 3)],
    )
    store = Store(spark, tmp_path)

    first_manifest = {
        row.recipient: row for row in deliver_claims(claims_df, store).collect()
    }
    counts = {name: row.row_count for name, row in first_manifest.items()}
    assert counts == {**dict.fromkeys(insurers[:-2], 2), "UNKNOWN": 4}
    for name, row in first_manifest.items():
        assert (
            collect_sorted(spark.read.parquet(row.folder), "recipient")
            == [(name,)] * row.row_count
        )

    subset_df = claims_df.filter("day(invoice_date) = 1")
    second_manifest = {
        row.recipient: row
        for row in deliver_claims(subset_df, store, ["A/B"]).collect()
    }
    assert second_manifest.pop("A/B").row_count == 1
    assert second_manifest == {
        name: row for name, row in first_manifest.items() if name != "A/B"
    }

    third_manifest_df = deliver_claims(
        claims_df.filter("insurer = '007'"), store, ["A/B"]
    )
    assert {
        row.recipient: row for row in third_manifest_df.collect()
    } == second_manifest


def test_insurer_change_removes_row_from_old_partition(spark, tmp_path):
    def export(*insurers):
        claims_df = make_df(
            spark, "id int, insurer string", enumerate(insurers)
        ).selectExpr(
            "*",
            "1 AS is_b2b_trx_new",
            "5 AS claim_amount_new",
            "DATE '2024-01-01' AS invoice_date",
        )
        return dict(
            collect_sorted(
                deliver_claims(claims_df, Store(spark, tmp_path)), "recipient", "folder"
            )
        )

    first = export("A", "A", "C")
    second = export("A", "B", "B")
    assert second.keys() == {"A", "B"} and second["A"] == first["A"]
    rows_by_recipient = {
        name: pq.read_table(folder).to_pylist()
        for name, folder in (first | second).items()
    }
    ids = {
        name: sorted(row["id"] for row in rows)
        for name, rows in rows_by_recipient.items()
    }
    assert ids == {"A": [0], "B": [1, 2], "C": []}
