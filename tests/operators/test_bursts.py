import random
from collections import defaultdict

from claimloom.operators.bursts import (
    find_anchored_bursts,
    find_daily_bursts,
    find_sliding_window_bursts,
)
from tests.builders import day, make_df, sort_nulls_first, collect_sorted

# Each case is (event days of a single series, days flagged by the anchor rule).
SINGLE_SERIES_CASES = [
    ([1, 2, 3], []),
    ([1, 2, 3, 4], [2, 3, 4]),
    ([1, 2, 3, 4, 5], [2, 3, 4]),
    ([1, 1, 2], [1, 1, 2]),
    ([1, 1, 1], [1, 1, 1]),
    ([1, 2, 2], []),
    ([1, 1, 8], [1, 1, 8]),
    ([1, 1, 9], []),
    ([1, 2, 3, 101, 102, 103], [3, 101, 102]),
    ([1, 2, 3, 4, 101, 102, 103, 104], [2, 3, 4]),
]


def to_dated_events(events):
    return sort_nulls_first(
        (entity, series, day(n), *rest) for entity, series, n, *rest in events
    )


def make_events_df(spark, events):
    return make_df(spark, "who int, series string, dt date", to_dated_events(events))


def collect_flagged_events(spark, events):
    return collect_sorted(
        find_anchored_bursts(make_events_df(spark, events), ["who"], "series", "dt", 7)
    )


def random_events():
    rng = random.Random(2)
    return [
        (entity, rng.choice("abc"), rng.randint(1, 5 + entity % 90))
        for entity in range(1500)
        for _ in range(rng.randint(1, 16))
    ]


def reference_bursts(events):
    timelines, marked_days = defaultdict(list), set()
    for entity, series, n in sorted(events):
        timelines[entity, series].append(n)
    for (entity, _), days in timelines.items():
        for first, second, third in zip(days, days[1:], days[2:]):
            if third - first <= 7:
                marked_days |= {(entity, second), (entity, third)}
    for (entity, series), days in timelines.items():
        indices = [index for index, n in enumerate(days) if (entity, n) in marked_days]
        if len(indices) >= 3:
            yield from (
                (entity, series, n)
                for n in days
                if n in days[indices[2] - 2 : indices[2] + 1]
            )


def test_anchored_bursts_on_single_series(spark):
    events = [
        (entity, "a", n)
        for entity, (days, _) in enumerate(SINGLE_SERIES_CASES)
        for n in days
    ]
    expected = [
        (entity, "a", n)
        for entity, (_, days) in enumerate(SINGLE_SERIES_CASES)
        for n in days
    ]
    assert collect_flagged_events(spark, events) == to_dated_events(expected)


def test_marked_days_propagate_only_within_same_entity(spark):
    bursts = [(1, "b", start + n) for start in (0, 60, 120) for n in (1, 2, 3)]
    isolated = [(entity, "a", n) for entity in (1, 2) for n in (2, 62, 122)]
    expected = [*isolated[:3], (1, "b", 3), (1, "b", 61), (1, "b", 62)]
    assert collect_flagged_events(spark, bursts + isolated) == to_dated_events(expected)


def test_anchored_bursts_match_event_level_reference(spark, as_on_a_cluster):
    events = random_events()
    assert collect_flagged_events(spark, events) == to_dated_events(
        reference_bursts(events)
    )


def test_sliding_window_bursts_match_brute_force(spark):
    events = random_events()
    timelines = defaultdict(list)
    for entity, series, n in events:
        timelines[entity, series].append(n)

    def peak_count(entity, series, n):
        windows = (range(start, start + 8) for start in range(n - 7, n + 1))
        return max(
            sum(event_day in window for event_day in timelines[entity, series])
            for window in windows
        )

    bursts_df = find_sliding_window_bursts(
        make_events_df(spark, events), ["who", "series"], "dt", 7, 3
    )
    assert collect_sorted(bursts_df) == to_dated_events(
        (*event, peak_count(*event)) for event in events if peak_count(*event) >= 3
    )


def test_daily_bursts_require_count_above_threshold(spark):
    events = [
        (1, "a", 1),
        (1, "b", 1),
        (1, "a", 2),
        (1, "b", 2),
        (1, "c", 2),
        (2, "a", 1),
    ]
    events_df = make_events_df(spark, events + [(None, "a", 1)] * 3)
    bursts_df = find_daily_bursts(events_df, ["who"], "dt", 2, "n")
    assert collect_sorted(bursts_df) == to_dated_events(
        (*event, 3) for event in events[2:5]
    )
