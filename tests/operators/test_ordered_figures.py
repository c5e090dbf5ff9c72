"""Check running totals, quantiles, periods, rolling counts and sampling against brute-force results."""

import hashlib
import math
import random
from itertools import accumulate, groupby

import pytest

from claimloom.operators.rolling import count_active_members, rolling_distinct_count
from claimloom.operators.running import (
    exact_quantiles,
    collapse_into_periods,
    with_running_totals,
)
from claimloom.operators.sampling import stratified_hash_sample
from tests.builders import day, make_df, sort_nulls_first, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

# The hot key and the null key each span several blocks.
GROUP_SIZES = {"hot": 900, None: 500, "one": 1, "two": 2, "few": 7, "some": 40}


def generate_groups(value_fn):
    return {
        key: [value_fn(index) for index in range(size)]
        for key, size in GROUP_SIZES.items()
    }


def make_shuffled_df(spark, groups):
    rows = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, "key string, place int, value int", rows)


def test_running_totals_continue_across_blocks(spark):
    rng = random.Random(3)
    groups = generate_groups(lambda _: rng.choice([None, -5, 0, 3, 11]))
    total_exprs = {"n": "1", "so_far": "value"}
    result = with_running_totals(
        make_shuffled_df(spark, groups), ["key"], ["place"], total_exprs
    )
    assert collect_sorted(result, "key", "place", "n", "so_far") == sort_nulls_first(
        (key, index, index + 1, running_total)
        for key, values in groups.items()
        for index, running_total in enumerate(
            accumulate(value or 0 for value in values)
        )
    )


def test_exact_quantiles(spark):
    rng = random.Random(4)
    groups = generate_groups(lambda _: rng.randint(0, 600))
    probabilities = {"low": 0.25, "high": 0.75}
    result = exact_quantiles(
        make_shuffled_df(spark, groups), ["key"], "value", probabilities, "n"
    )
    assert collect_sorted(result, "key", "n", "low", "high") == sort_nulls_first(
        (
            key,
            len(values),
            *(sorted(values)[math.ceil(p * len(values)) - 1] for p in (0.25, 0.75)),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("run_length", [1, 3, 450])
def test_periods_continue_across_blocks(spark, run_length):
    groups = generate_groups(lambda index: [None, 1, 1, 2][index // run_length % 4])
    expected = []
    for key, values in groups.items():
        runs = groupby(range(len(values)), key=values.__getitem__)
        starts = [(value, next(indices)) for value, indices in runs]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [(key, n + 1, *starts[n], end) for n, end in enumerate(ends)]
    result = collapse_into_periods(
        make_shuffled_df(spark, groups), ["key"], "place", "value"
    )
    assert collect_sorted(result) == sort_nulls_first(expected)


def random_events():
    rng = random.Random(5)
    days = [*range(1, 40), *range(90, 120)]
    return [
        (rng.randint(0, 9), rng.randint(0, 25), rng.choice(days)) for _ in range(700)
    ]


def make_events_df(spark):
    return make_df(
        spark,
        "key int, who int, dt date",
        [(key, member, day(n)) for key, member, n in random_events()],
    )


def test_rolling_distinct_count(spark):
    events, expected = random_events(), set()
    for key, _, n in events:
        members = [
            member
            for other_key, member, m in events
            if other_key == key and n - 8 < m <= n
        ]
        expected.add((key, day(n), len(set(members)), len(members)))
    result = rolling_distinct_count(
        make_events_df(spark), ["key"], "who", "dt", 8, "n", seen="1"
    )
    assert collect_sorted(result) == sort_nulls_first(expected)


def test_active_member_counts_include_days_without_events(spark):
    events = random_events()

    def active_between(start, end):
        return {member for _, member, n in events if start <= n <= end}

    result = count_active_members(
        make_events_df(spark), "who", "dt", {"d1": 1, "d30": 30}, "new"
    )
    assert collect_sorted(result) == [
        (
            day(n),
            len(active_between(n, n)),
            len(active_between(n - 29, n)),
            len(active_between(n, n) - active_between(0, n - 1)),
        )
        for n in range(1, 120)
    ]


def test_stratified_sample_selects_smallest_hashes_per_stratum(spark):
    df = make_shuffled_df(spark, generate_groups(lambda index: index))
    sample_df = stratified_hash_sample(
        df, ["key"], "sha2(string(place), 256)", "ceil(stratum_size / 3)"
    )
    expected = []
    for key, size in GROUP_SIZES.items():
        hash_order = sorted(
            range(size), key=lambda index: hashlib.sha256(b"%d" % index).digest()
        )
        expected += [(key, index, size) for index in hash_order[: math.ceil(size / 3)]]
    assert collect_sorted(
        sample_df, "key", "place", "stratum_size"
    ) == sort_nulls_first(expected)
