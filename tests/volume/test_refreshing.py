from claimloom.plans import warehouse
from claimloom.plans.refresh import consultation_claims
from claimloom.specification import load_specification
from tests.builders import success, visit, write_sources
from tests.comparison import assert_matches_sql
from tests.volume.plans import (
    COLLECTED_STRING_COLUMNS,
    count_shuffles_with_columns,
    recorded_shuffles,
)


def test_refresh_shuffles_full_consultation_rows_once(merged):
    assert count_shuffles_with_columns(merged.by_refresh, "doctor_id") == 1


def test_refresh_selects_latest_claims_without_shuffle(merged):
    assert (
        count_shuffles_with_columns(merged.by_refresh, *COLLECTED_STRING_COLUMNS) == 0
    )


def test_skewed_consultation_claims_are_aggregated_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "_ROWS_IN_ONE_TASK", 2)
    claims = [
        success(consultation_id, on=n)
        for consultation_id in (1, None)
        for n in (1, 2, 3)
    ]
    source_dir = write_sources(tmp_path, consultation=[visit(1)], discharge=claims)
    with recorded_shuffles(spark) as shuffles:
        stored_df = consultation_claims(spark, source_dir)
    assert count_shuffles_with_columns(shuffles, *COLLECTED_STRING_COLUMNS) == 1
    assert_matches_sql(stored_df, load_specification("consultation_claims"), source_dir)
