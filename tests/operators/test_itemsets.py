import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from claimloom.operators.itemsets import mine_association_rules
from tests.builders import make_df


def test_association_rules_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [
        sorted({int(rng.expovariate(0.3)) for _ in range(4)}) for _ in range(400)
    ]
    baskets += [list(range(30))] * 9 + [list(range(20, 80))]
    counts = Counter(
        itemset for b in baskets for n in (1, 2, 3) for itemset in combinations(b, n)
    )
    expected = {}
    for itemset, support_count in counts.items():
        for consequent in itemset if len(itemset) > 1 and support_count >= 9 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            if 5 * support_count >= counts[antecedent]:
                confidence = support_count / counts[antecedent]
                lift = confidence * len(baskets) / counts[(consequent,)]
                expected[antecedent, consequent] = pytest.approx(
                    (support_count, confidence, lift)
                )

    items_df = make_df(
        spark, "id int, item int", [(n, i) for n, b in enumerate(baskets) for i in b]
    )
    rules = mine_association_rules(
        items_df, "id", "item", 5, Fraction(1, 50), Fraction(1, 5)
    ).collect()
    assert {(tuple(rule.given), rule.implied): rule[2:] for rule in rules} == expected
