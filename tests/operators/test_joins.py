import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from claimloom.operators.asof import asof_join
from claimloom.operators.diff import find_changed_rows
from claimloom.operators.joins import semi_join, anti_join, lookup_join
from claimloom.operators.reconcile import remap_legacy_ids, reconcile
from claimloom.operators.skipping import IdRanges
from tests.builders import day, make_df, sort_nulls_first, collect_sorted


def largest_task_share(df):
    partition_weights_df = df.groupBy(spark_partition_id()).agg(F.sum("weight"))
    sizes = [size for _, size in partition_weights_df.collect()]
    return max(sizes) / sum(sizes)


def make_skewed_facts(spark, hot_key):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 500) AS key", "1 + id / 1e9D AS weight"
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, as_on_a_cluster):
    facts_df = make_skewed_facts(spark, 0)
    counts_df = facts_df.groupBy("key").count()
    weight_expr = "IF(count > 0, weight, 1) AS weight"
    assert (
        largest_task_share(
            facts_df.join(counts_df, "key", "left").selectExpr(weight_expr)
        )
        > 1 / 3
    )
    assert (
        largest_task_share(
            lookup_join(facts_df, counts_df, ["key"]).selectExpr(weight_expr)
        )
        < 1 / 5
    )


def test_salting_spreads_null_keys_across_partitions(spark, as_on_a_cluster, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    lookup_df = spark.range(500).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(
        make_skewed_facts(spark, "NULL"), lookup_df, ["key"], salt="id"
    )
    assert largest_task_share(joined_df) < 1 / 5
    assert collect_sorted(joined_df, "count(*)", "count_if(name <=> string(key))") == [
        (30_000, 30_000)
    ]


def test_null_safe_matching_is_opt_in(spark):
    left_df = make_df(spark, "key string", [("a",), ("",), (None,)])
    right_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_sorted(semi_join(left_df, right_df, ["key"])) == [("a",)]
    assert collect_sorted(anti_join(left_df, right_df, ["key"])) == [(None,), ("",)]
    assert collect_sorted(semi_join(left_df, right_df, ["key"], nulls_match=True)) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted(anti_join(left_df, right_df, ["key"], nulls_match=True)) == [
        ("",)
    ]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(
        TypeError, match="key is int on the left and bigint on the right"
    ):
        lookup_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"]
        )


def test_legacy_id_mapping_takes_precedence_and_can_fan_out(spark):
    df = make_df(
        spark, "own_id int, legacy_id int", [(1, 10), (2, 20), (3, 99), (None, None)]
    )
    id_map_df = make_df(
        spark, "legacy_id int, current_id int", [(10, 7), (20, 8), (20, 9)]
    )
    remapped_df = remap_legacy_ids(df, id_map_df, "id")
    assert collect_sorted(remapped_df, "own_id", "id") == [
        (None, None),
        (1, 7),
        (2, 8),
        (2, 9),
        (3, 3),
    ]


@pytest.mark.parametrize("crowded_above", [0, 3, 1000])
def test_reconcile_result_is_independent_of_skew_threshold(spark, crowded_above):
    duplicates = [(4, "e"), (5, "f"), (None, None)] * 9
    preferred = [
        (key, text, None, True)
        for key, text in [(1, "a"), (1, None), (2, "c"), *duplicates]
    ]
    duplicates = [(4, "v"), (4, "w"), (6, "u"), (None, "z")] * 9
    secondary = [
        (key, text, text, False) for key, text in [(1, "x"), (3, "y"), *duplicates]
    ]
    df = make_df(
        spark, "id int, shared string, own string, first boolean", preferred + secondary
    )

    matched = [(1, "a", "x"), (1, "x", "x"), (4, "e", "v"), (4, "e", "w")]
    unmatched = [(2, "c", None), (3, "y", "y"), (5, "f", None), (6, "u", "u")]
    null_id_rows = [(None, "z", "z"), (None, None, None)]
    merged_df = reconcile(df, "id", "first", crowded_above)
    assert collect_sorted(merged_df) == sort_nulls_first(
        matched + unmatched + null_id_rows
    )


def test_reconcile_does_not_fan_out_duplicates_on_both_sides(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "7 AS key", "id % 2 AS value", "id % 2 = 1 AS first"
    )
    assert collect_sorted(reconcile(duplicates_df, "key", "first")) == [(7, 1)]


def test_id_ranges_cover_all_ids_and_exclude_largest_gaps(spark, tmp_path, capsys):
    target_ids = [-(2**63), 5, 7, 1000, 1100, 2**63 - 1, None]
    ranges = IdRanges(make_df(spark, "id bigint", zip(target_ids)), "id", at_most=4)
    make_df(spark, "n bigint", zip([*target_ids, 0, 6, 500, 9999])).write.parquet(
        str(tmp_path / "ids")
    )
    filtered_df = spark.read.parquet(str(tmp_path / "ids")).filter(ranges.contain("n"))
    assert collect_sorted(filtered_df) == sort_nulls_first(zip([*target_ids, 6]))
    filtered_df.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out
    assert IdRanges(make_df(spark, "id bigint", []), "id").contain("n") == "false"


def test_asof_join_returns_latest_state_on_or_before_date(spark):
    states = [
        (1, day(2), "open"),
        (1, day(5), None),
        (1, day(8), "done"),
        (2, day(1), "other"),
    ]
    left_rows = [(1, day(n)) for n in (1, 2, 2, 4, 6, 9)] + [
        (1, None),
        (3, day(9)),
        (None, day(9)),
    ]
    joined_df = asof_join(
        make_df(spark, "id int, on date", left_rows),
        make_df(spark, "id int, on date, state string", states),
        ["id"],
        "on",
    )
    expected_states = [None, "open", "open", "open", None, "done", None, None, None]
    assert collect_sorted(joined_df) == sort_nulls_first(
        (*row, state) for row, state in zip(left_rows, expected_states)
    )


def test_diff_lists_changed_columns_using_null_safe_comparison(spark):
    schema = "id int, `z z` string, a int"
    old_df = make_df(
        spark, schema, [(1, "x", 1), (2, None, None), (3, "x", None), (4, "gone", 0)]
    )
    new_df = make_df(
        spark, schema, [(1, None, 2), (2, None, None), (3, "x", 0), (5, None, None)]
    )
    assert collect_sorted(
        find_changed_rows(old_df, new_df, ["id"]),
        "id",
        "change_type",
        "changed_columns",
    ) == [
        (1, "changed", "a,z z"),
        (3, "changed", "a"),
        (5, "added", None),
    ]
