from pathlib import Path
from types import SimpleNamespace

import pytest

from claimloom.scratch import (
    briefly_spilled,
    create_scratch_folder,
    spill_to_parquet,
    run_step_and_spill,
)
from claimloom.session import applied, get_unset_settings
from claimloom.sources.store import COMPACTION_THRESHOLD, Store
from tests.builders import make_df, sort_nulls_first, collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path)["things"]


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, "key int, value string", rows)


def test_replace_keeps_earlier_versions_readable(table, things):
    assert not table.exists() and table.version() == 0
    for version in range(1, 6):
        table.replace(things((version, "x")))
        assert table.version() == version
    assert collect_sorted(table.read()) == [(5, "x")]
    assert collect_sorted(table.read(2)) == [(2, "x")]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError, match="things"):
        table.read()


def test_failed_write_is_not_committed(spark, table, things):
    table.replace(things((1, "kept")))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS key"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [(1, "kept")]


def test_labelled_write_is_idempotent(table, things):
    for label in ("first", "second", "second"):
        table.append(things((1, label)), label)
    assert collect_sorted(table.read()) == [(1, "first"), (1, "second")]


def test_upsert_replaces_and_deletes_all_rows_per_key(spark, table, things):
    table.replace(things((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    delete_keys_df = make_df(spark, "key int", [(1,), (2,)])
    table.upsert(
        things((1, "f"), (4, "g"), (4, "h"), (None, "i")), ["key"], clear=delete_keys_df
    )
    assert collect_sorted(table.read()) == [
        (None, "i"),
        (1, "f"),
        (3, "d"),
        (4, "g"),
        (4, "h"),
    ]
    assert collect_sorted(table.read(matching=delete_keys_df)) == [(1, "f")]


def test_compaction_preserves_upserted_rows(spark, table, things):
    expected = {}
    for n in range(2 * COMPACTION_THRESHOLD + 1):
        key, delete_key = n % 7, n * 3 % 5
        expected.pop(delete_key, None)
        expected[key] = str(n)
        table.upsert(
            things((key, str(n))),
            ["key"],
            clear=make_df(spark, "key int", [(delete_key,)]),
        )
    assert len(table.folders()) < COMPACTION_THRESHOLD
    assert collect_sorted(table.read()) == sort_nulls_first(expected.items())


@pytest.mark.parametrize("key", ["", "key"])
def test_small_upserts_do_not_rewrite_large_table(spark, table, things, key):
    df = spark.range(100_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    table.replace(df, key=key)
    (base_dir,) = table.folders()
    for n in range(20):
        table.upsert(things((n % 15, str(n))), ["key"])
        assert (
            table.folders()[0] == base_dir
            and len(table.folders()) <= COMPACTION_THRESHOLD + 1
        )
    assert table.read().count() == 100_000
    assert collect_sorted(
        table.read().filter("length(value) < 3"), "int(value)"
    ) == list(zip(range(5, 20)))


def test_read_after_upsert_does_not_shuffle_base_table(
    spark, table, as_on_a_cluster, capsys
):
    table.replace(spark.range(1000).selectExpr("id", "'old' AS `a value`"), key="id")
    updates_df = spark.range(0, 1200, 2).selectExpr("id", "'new' AS `a value`")
    table.upsert(updates_df, ["id"], clear=spark.range(100))
    for df, expected_count in (
        (table.read(), 1050),
        (table.read(matching=spark.range(90, 110)), 15),
    ):
        df.explain()
        plan_above_scan, bucketed_scan, _ = capsys.readouterr().out.partition(
            "Bucketed: true"
        )
        assert (
            bucketed_scan
            and "Join" in plan_above_scan
            and "Exchange" not in plan_above_scan
        )
        assert df.count() == expected_count


def test_compaction_preserves_bucketing_when_deltas_exceed_base_size(
    spark, table, capsys, as_on_a_cluster
):
    table.replace(spark.range(3), key="id")
    for n in range(1, COMPACTION_THRESHOLD):
        table.upsert(
            spark.range(1000 * n, 1000 * n + 1000), ["id"], clear=spark.range(1)
        )
    assert len(table.folders()) == 1 and table.expire() == []
    table.read().groupBy("id").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert table.read().count() == 2 + 1000 * (COMPACTION_THRESHOLD - 1)


def test_writes_reject_mismatched_columns_or_keys(table, things):
    table.upsert(things((1, "a")), ["key"])
    with pytest.raises(ValueError, match="keys"):
        table.append(things((1, "b")))
    with pytest.raises(ValueError, match="columns"):
        table.upsert(things((1, "b")).drop("value"), ["key"])


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up(spark, things):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(
        spark, "test"
    )
    with briefly_spilled(things((1, "a"))) as spilled_df:
        assert collect_sorted(spilled_df) == [(1, "a")]
        file = Path(spilled_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_step_deletes_only_its_own_scratch_tables(things):
    spilled_dfs = [spill_to_parquet(things((1, "a")))]

    def step(df):
        spilled_dfs.append(spill_to_parquet(df))
        return spilled_dfs[-1]

    spilled_dfs.append(run_step_and_spill(step, spilled_dfs[0]))
    files = (Path(df.inputFiles()[0].removeprefix("file://")) for df in spilled_dfs)
    assert [file.exists() for file in files] == [True, False, True]
    assert collect_sorted(spilled_dfs[-1]) == [(1, "a")]


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_tuning_respects_session_config_and_is_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with applied(
        spark, get_unset_settings(spark, {configured_key: "3", unset_key: "5"})
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
