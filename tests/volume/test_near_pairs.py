from claimloom.operators.similarity import find_fuzzy_pairs
from claimloom.scratch import spill_to_parquet
from tests.builders import make_df, collect_sorted
from tests.volume.plans import count_shuffles_with_columns, recorded_shuffles


def test_segments_are_shuffled_only_for_large_groups(spark):
    rows = [(1, "abcd"), (1, "abce"), (2, "abcd"), (2, "abcf"), (2, "wxyz")]
    with recorded_shuffles(spark) as shuffles:
        pairs_df = find_fuzzy_pairs(
            make_df(spark, "key int, text string", rows), ["key"], 1, (2,)
        )
        assert (
            count_shuffles_with_columns(shuffles, "text", "_steps") > 0
            and count_shuffles_with_columns(shuffles, "_signature") == 0
        )
        pairs_df = spill_to_parquet(pairs_df)
    assert (
        count_shuffles_with_columns(shuffles, "_signature")
        == count_shuffles_with_columns(shuffles, "_other__signature")
        == 1
    )
    assert collect_sorted(pairs_df) == [(1, "abcd", "abce", 1), (2, "abcd", "abcf", 1)]
