from claimloom.operators.dedupe import latest_per_key, min_per_key, top_n_per_key
from claimloom.operators.enrich import summarize_entity_events, with_child_flags
from tests.builders import make_df, collect_sorted

ROWS = [
    (1, 5, "b"),
    (1, 5, "a"),
    (1, 4, None),
    (2, None, "x"),
    (2, 1, "y"),
    (None, 1, "é"),
]
COLUMNS = "key int, time int, text string"


def test_latest_row_does_not_depend_on_row_order(spark):
    tied_rows = [*ROWS, (None, 1, "z"), (2, 1, None)]
    for rows in (tied_rows, tied_rows[::-1] * 2):
        latest_df = latest_per_key(make_df(spark, COLUMNS, rows), ["key"], ["time"])
        assert collect_sorted(latest_df) == [(None, 1, "z"), (1, 5, "a"), (2, 1, None)]


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_key(
        make_df(spark, COLUMNS, ROWS), ["key"], ["time DESC", "text"], 2
    )
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert collect_sorted(top_df.filter("key = 1"), "place", "text") == [
        (1, "a"),
        (2, "b"),
    ]


def test_min_per_key_takes_values_from_same_row(spark):
    df = make_df(spark, COLUMNS, ROWS)
    min_df = min_per_key(df, ["key"], ["time", "text"], "count(*) AS n")
    expected = [(None, 1, "é", 1), (1, 4, None, 3), (2, None, "x", 2)]
    assert collect_sorted(min_df, "key", "time", "text", "n") == expected


def test_child_flags_do_not_duplicate_parent_rows(spark):
    def make_keys_df(*values):
        return make_df(spark, "key int", [(value,) for value in values])

    child_dfs = {"a": make_keys_df(1, 1, 2, None), "b": make_keys_df(2, 2, 9)}
    flagged_df = with_child_flags(make_keys_df(1, 2, 3), "key", child_dfs)
    assert collect_sorted(flagged_df) == [(1, 1, 0), (2, 1, 1), (3, 0, 0)]


def test_entity_summary_reports_first_event_count_and_bucket(spark):
    summary_df = summarize_entity_events(
        make_df(spark, COLUMNS, ROWS), "key", "time", {1: "few", 3: "it's $3"}
    )
    assert collect_sorted(summary_df) == [(1, 4, 3, "it's $3"), (2, 1, 2, "few")]
