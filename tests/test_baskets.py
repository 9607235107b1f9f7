"""Products bought together against all subsets of small baskets."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import isclose, prod

from clvforge.operators.baskets import products_bought_together

SCHEMA = "order_id long, line_number long, product_id long, line_amount double"


def test_frequent_sets_equal_a_count_of_all_subsets(spark):
    rng = random.Random(7)
    lines = [(order, n, rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, None]), 1.0) for order in range(150) for n in range(rng.randrange(1, 7))]
    baskets = defaultdict(set)
    for order, _, product, _ in lines:
        if product:
            baskets[order].add(product)
    counts = Counter(s for b in baskets.values() for size in range(1, len(b) + 1) for s in combinations(sorted(b), size))
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= 10}

    found = products_bought_together(spark.createDataFrame(lines + lines[:50], SCHEMA)).collect()
    assert {tuple(r.products): r.orders for r in found} == expected and len(found) == len(expected)
    for r in found:
        support = r.orders / len(baskets)
        assert isclose(r.support, support)
        assert isclose(r.lift, support / prod(counts[(p,)] / len(baskets) for p in r.products))


def test_no_orders_have_no_products_together(spark):
    assert products_bought_together(spark.createDataFrame([], SCHEMA)).count() == 0
    assert products_bought_together(spark.createDataFrame([(1, 1, 1, 1.0), (1, 2, 2, 1.0)], SCHEMA)).count() == 0
