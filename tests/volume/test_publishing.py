from claimloom.plans.warehouse import MASTER_TABLE
from claimloom.sources.store import Store
from tests.builders import sort_nulls_first, collect_sorted
from tests.volume.plans import get_physical_plan, count_shuffled_rows


def test_merged_table_is_read_without_shuffle_or_sort(spark, merged):
    plan = get_physical_plan(Store(spark, merged.store_dir)[MASTER_TABLE].read())
    assert "Join" in plan and "Exchange" not in plan and ") Sort\n" not in plan


def test_unchanged_rows_in_unbucketed_table_are_not_shuffled(
    slightly_changed, as_on_a_cluster
):
    df = slightly_changed.read()
    assert 0 < count_shuffled_rows(df.select("id")) < 100
    assert collect_sorted(df, "id") == sort_nulls_first(
        zip([None, 7, *range(1, 8), *range(9, 20_000)])
    )
    assert collect_sorted(df.filter("id IS NULL OR id = 7"), "value") == [("new",)] * 3
