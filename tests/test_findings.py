"""Tests for billing and screening findings on handwritten cases. All insurers are fictional."""

from decimal import Decimal

from claimloom.billing.mistakes import misdirected_claims, reused_billing_numbers
from claimloom.billing.overbilling import billed_while_not_completed
from claimloom.billing.receivables import (
    approx_claim_percentiles,
    reconciliation_status,
)
from claimloom.reports.insurers import insurer_scorecard
from claimloom.screening.patterns import doctor_concurrency
from tests.builders import (
    utc_timestamp,
    day,
    make_invoice_line,
    collect_sorted,
    success,
    visit,
    write_sources,
)


def make_alias_rows(*pairs):
    return [
        {"sheet": "payor_code", "alias_text": alias, "insurance_name": name}
        for alias, name in pairs
    ]


def test_concurrency_counts_long_consultations_and_ignores_later_edits(spark, tmp_path):
    def make_version(consultation_id, doctor_id, start, end, **columns):
        return visit(
            consultation_id,
            doctor_id=doctor_id,
            created_at=start,
            updated_at=end,
            **columns
        )

    # Each doctor has two consultations from 4:15 to 4:25, and one that began at 3:00.
    short = [
        make_version(10 * d + n, d, utc_timestamp(1, 4, 15), utc_timestamp(1, 4, 25))
        for d in (1, 2, 3, 4)
        for n in (1, 2)
    ]
    ninety_minutes = [make_version(10, 1, utc_timestamp(1, 3), utc_timestamp(1, 4, 30))]
    edited = [
        make_version(20, 2, utc_timestamp(1, 3), utc_timestamp(1, 3, 20)),
        make_version(20, 2, utc_timestamp(1, 3), utc_timestamp(2, 1)),
    ]
    edit_only = [make_version(30, 3, utc_timestamp(1, 3), utc_timestamp(2, 1))]
    cancelled = make_version(
        40,
        4,
        utc_timestamp(1, 3),
        utc_timestamp(1, 3, 5),
        consultation_status="CANCELLED",
    )
    corrected = [
        cancelled,
        make_version(40, 4, utc_timestamp(1, 3), utc_timestamp(1, 5)),
    ]
    versions = [*short, *ninety_minutes, *edited, *edit_only, *corrected]
    concurrency_df = doctor_concurrency(
        spark, write_sources(tmp_path, consultation=versions), min_open=2
    )
    actual = collect_sorted(
        concurrency_df, "doctor_id", "consultations", "without_end", "most_at_once"
    )
    assert actual == [(1, 3, 0, 3), (2, 3, 0, 2), (3, 3, 1, 2), (4, 3, 1, 2)]


def test_misdirected_claims_use_only_the_payer_named_on_the_claim(spark, tmp_path):
    payers = {
        1: "both",
        2: "alpha",
        3: " B1 ",
        4: "AAA",
        5: "AAA",
        6: "unheard of",
        7: "Beta",
    }
    source_dir = write_sources(
        tmp_path,
        consultation=[visit(n, card="beta card") for n in (*payers, 8)],
        invoice_line=[make_invoice_line(n, payor=payer) for n, payer in payers.items()],
        discharge=[success(4, payor_name="Beta"), success(5, payor_name="Alpha")],
        insured_member=[
            {"member_code": "alpha card", "assigned_plan_id": 1},
            {"member_code": "beta card", "assigned_plan_id": 2, "payor_code": "a1"},
        ],
        assigned_plan=[{"id": n, "payor_id": n} for n in (1, 2)],
        org_unit=[{"id": 1, "name": "Alpha"}, {"id": 2, "name": "Beta"}],
        insurer_alias=make_alias_rows(
            ("both", "Alpha"),
            ("both", "Beta"),
            ("a1", "Alpha"),
            ("b1", "Beta"),
            ("agg", "AAA"),
        ),
    )
    claims_df = misdirected_claims(spark, source_dir)
    actual = collect_sorted(claims_df, "consultation_id", "insurer", "card_insurer")
    assert actual == [(2, "ALPHA", "BETA"), (5, "ALPHA", "BETA")]


def test_ambiguous_legacy_id_is_not_reported_as_billing_number_reuse(spark, tmp_path):
    def make_ambiguous_line(claim_id, on=1):
        return make_invoice_line(
            None, on, old_consult_id=900, claim_id=claim_id, approve_konsul=10
        )

    source_dir = write_sources(
        tmp_path,
        consultation=[
            visit(1, old_consult_id=900),
            visit(2, old_consult_id=900),
            visit(3),
        ],
        invoice_line=[
            *(
                make_ambiguous_line(claim_id)
                for claim_id in ("C1", "C2", "C3", "C4", "C4")
            ),
            make_ambiguous_line("C2", on=9),
            make_invoice_line(2, claim_id="C3"),
            make_invoice_line(3, claim_id="c4 ", approve_konsul=5),
        ],
    )
    assert collect_sorted(reused_billing_numbers(spark, source_dir)) == [
        ("claim", "C4", 3, 2, 15, 1, 3)
    ]


def test_scorecard_counts_each_discharge_and_invoice_line_by_its_stated_status(
    spark, tmp_path
):
    fees = {"consult_fee_ops": 10, "consult_fee_consult_excess": 8}
    rejected_line = make_invoice_line(2, payor="Beta", final_status="REJECTED")
    source_dir = write_sources(
        tmp_path,
        discharge=[
            success(1, payor_name="Alpha", status_discharge="Unsuccessful", **fees),
            success(2, payor_name="Beta", status_discharge="Discharge Success", **fees),
        ],
        invoice_line=[
            rejected_line,
            rejected_line,
            make_invoice_line(2, on=9, payor="agg", final_status="PAID"),
        ],
        insurer_alias=make_alias_rows(("agg", "AAA")),
    )
    columns = ("insurer", "success_rate", "approved_share", "rejection_rate")
    actual = collect_sorted(insurer_scorecard(spark, source_dir), *columns)
    assert actual == [("ALPHA", 0, 0, None), ("BETA", 1, 0.8, 0.5)]


def test_flags_charges_before_consultation_start_or_with_null_status(spark, tmp_path):
    statuses = {1: "COMPLETED", 2: None, 3: "CANCELLED", 4: "completed"}
    source_dir = write_sources(
        tmp_path,
        consultation=[
            visit(n, on=11, consultation_status=statuses[n]) for n in statuses
        ],
        invoice_line=[
            make_invoice_line(n, on=1 if n == 1 else 11, approve_konsul=5)
            for n in (*statuses, 99)
        ],
    )
    actual = collect_sorted(
        billed_while_not_completed(spark, source_dir), "consultation_id", "finding"
    )
    assert actual == [(1, "not_started"), (2, "status_unknown"), (3, "not_completed")]


def test_percentiles_return_input_amounts_at_18_digit_precision(spark, tmp_path):
    amounts = [Decimal("1234567890123456.71") + Decimal(n) / 100 for n in range(10)]
    lines = [make_invoice_line(1, approve_obat=amount) for amount in amounts]
    source_dir = write_sources(tmp_path, invoice_line=lines)
    actual = collect_sorted(
        approx_claim_percentiles(spark, source_dir), "p50", "p90", "p99"
    )
    assert actual == [(amounts[4], amounts[8], amounts[9])]


def test_billing_jobs_respect_legacy_cutoff(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        consultation=[visit(1, on=60, old_consult_id=900)],
        invoice_line=[make_invoice_line(7, old_consult_id=900)],
    )
    assert collect_sorted(
        reconciliation_status(spark, source_dir), "consultation_id"
    ) == [(7,)]
    assert collect_sorted(
        reconciliation_status(spark, source_dir, day(61)), "consultation_id"
    ) == [(1,)]
