from claimloom.plans import flags
from claimloom.plans.warehouse import FLAGS_TABLE, Warehouse
from tests.builders import day, make_df, collect_sorted
from tests.volume.plans import (
    count_shuffles_with_columns,
    get_physical_plan,
    recorded_shuffles,
)


def test_non_skewed_patients_are_shuffled_before_explode_and_flagged_like_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(flags, "BUSY_ABOVE", 4)
    days_by_patient = {1: (1, 2, 3, 4), 2: (1, 2, 3, 4, 90)}
    rows = [
        (100 * patient + n, str(patient), day(n), "Q11", 0)
        for patient in days_by_patient
        for n in days_by_patient[patient]
    ]
    schema = "consultation_id int, profile_id string, dt date, icdx string, prescription_flag int"
    with recorded_shuffles(spark) as shuffles:
        flagged_df = flags.flag_claims(make_df(spark, schema, rows))
    assert count_shuffles_with_columns(shuffles, "profile_id", "icdx") == 1
    actual = collect_sorted(flagged_df, "consultation_id", *flags.FLAG_COLUMNS)
    assert actual == [
        (consultation_id, None, 1, 1)
        for consultation_id in (102, 103, 104, 202, 203, 204)
    ]


def test_flag_rules_read_parquet_instead_of_checkpointed_rdd(spark, loads):
    flagged_df = Warehouse.open(spark, loads.before).table(FLAGS_TABLE)
    assert "ExistingRDD" not in get_physical_plan(flagged_df)
    assert collect_sorted(
        flagged_df.filter(f"{flags.SAME_DAY_FLAG} = 1"), "consultation_id"
    ) == [(1,), (2,), (3,)]
