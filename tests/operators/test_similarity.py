import random
from itertools import combinations, product

import pytest

from claimloom.operators.similarity import find_fuzzy_matches, find_fuzzy_pairs
from tests.builders import make_df, sort_nulls_first, collect_sorted


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def generate_misspellings(seed, count):
    """Generate distinct strings of varying length (including empty), many only a few edits apart."""
    rng, alphabet = random.Random(seed), "ab é😀"
    texts = ["", "a", *("".join(rng.choices(alphabet, k=k)) for k in (4, 8, 13, 25))]
    while len(texts) < count:
        text = rng.choice(texts)
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
        if text not in texts:
            texts.append(text)
    return texts


@pytest.mark.parametrize("split_again_above", [(), (10,), (10, 100)])
def test_fuzzy_pairs_match_brute_force_at_any_split_depth(spark, split_again_above):
    groups = {
        1: generate_misspellings(1, 200),
        2: generate_misspellings(1, 40),
        3: ["a", "b"],
        4: ["a"],
    }
    rows = [(key, text) for key, texts in groups.items() for text in texts]
    pairs_df = find_fuzzy_pairs(
        make_df(spark, "key int, text string", rows), ["key"], 2, split_again_above
    )
    assert collect_sorted(
        pairs_df, "key", "least(text, match)", "greatest(text, match)", "distance"
    ) == [
        (key, *pair, distance)
        for key, texts in groups.items()
        for pair in combinations(sorted(texts), 2)
        if (distance := edit_distance(*pair)) <= 2
    ]


def test_fuzzy_matches_equal_brute_force(spark):
    texts = generate_misspellings(2, 240)
    queries, candidates = texts[::2], texts[::3]
    dfs = (
        make_df(spark, "text string", [(text,) for text in side])
        for side in (queries, candidates)
    )
    assert collect_sorted(find_fuzzy_matches(*dfs, 3)) == sort_nulls_first(
        (*pair, distance)
        for pair in product(queries, candidates)
        if (distance := edit_distance(*pair)) <= 3
    )
