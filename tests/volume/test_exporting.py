from claimloom.reports.deliveries import insurer_portal_export
from tests.builders import collect_sorted
from tests.volume.plans import count_shuffles_with_columns, recorded_shuffles


def test_export_shuffles_full_consultation_rows_only_by_id_and_recipient(spark, loads):
    with recorded_shuffles(spark) as shuffles:
        assert collect_sorted(
            insurer_portal_export(spark, loads.before), "row_count"
        ) == [(4,)]
    assert count_shuffles_with_columns(shuffles, "doctor_id") == 2
