from claimloom.operators.skipping import bloom_prefilter
from claimloom.sources.store import Store
from tests.builders import make_df, collect_sorted
from tests.volume.plans import get_physical_plan


def upsert_twice_and_read(spark, store_dir, key):
    table = Store(spark, store_dir)["things"]
    df = spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS value")
    table.replace(df.selectExpr("*", "0 AS load"), key=key)
    for load in (1, 2):
        table.upsert(
            df.filter(f"id >= {load}").selectExpr("*", f"{load} AS load"), ["id"]
        )
    assert collect_sorted(table.read().filter("id < 4"), "id", "load") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    return table.read()


def test_large_upsert_keys_are_not_broadcast(spark, tmp_path):
    assert "Broadcast" not in get_physical_plan(
        upsert_twice_and_read(spark, tmp_path, key="")
    )


def test_bucketed_upserts_are_neither_broadcast_nor_shuffled(spark, tmp_path):
    assert "Exchange" not in get_physical_plan(
        upsert_twice_and_read(spark, tmp_path, key="id")
    )


def test_bloom_prefilter_keeps_all_matches_and_anti_returns_complement(spark):
    df = spark.range(5_000).selectExpr("nullif(id - 100, 0) AS id")
    keys_df = make_df(spark, "id bigint", [(None,), (-7,), (3,), (3,), (2**63 - 1,)])
    assert collect_sorted(bloom_prefilter(df, keys_df, ["id"])) == [
        (None,),
        (-7,),
        (3,),
    ]
    assert bloom_prefilter(df, keys_df, ["id"], "anti").count() == 4_997
