from claimloom.plans.changes import master_refresh_changes
from tests.builders import day, collect_sorted
from tests.volume.plans import count_shuffles_with_columns, recorded_shuffles


def test_change_detection_does_not_shuffle_master_rows(spark, loads):
    with recorded_shuffles(spark) as shuffles:
        changes_df = master_refresh_changes(spark, loads.after, day(20))
    actual = collect_sorted(changes_df, "consultation_id", "change_type")
    assert actual == [(1, "changed"), (2, "changed"), (3, "changed"), (4, "added")]
    assert count_shuffles_with_columns(shuffles, "doctor_id", "claim_amount_new") == 0
