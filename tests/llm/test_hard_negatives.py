"""Mining through blocks gives what scoring every pair gives."""

import math
import random

import numpy as np
import pytest

from clvforge.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor boolean"


def plainly_mined(rows):
    usable = [
        (i, vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector], anchor)
        for i, (vec_id, label, vector, anchor) in enumerate(rows)
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    mined = []
    for i, anchor_id, label, vector, anchor in usable:
        if not anchor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), n is None, n or 0, j, other) for j, n, other, v, _ in usable if j != i)
        for positive, no_id, positive_id, _, _ in [s for s in scored if s[4] == label][:5]:
            fits = [s for s in scored if s[4] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            mined += [(anchor_id, None if no_id else positive_id, r, None if s[1] else s[2], -positive, -s[0]) for r, s in enumerate(fits, 1)]
    return mined


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is None, x or 0) for x in r])


def clustered(rng, n, width, centres):
    places = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(centres)]
    for i in range(n):
        centre = rng.choice(places)
        yield i, rng.randrange(3), [c + rng.gauss(0, 0.3) for c in centre], i % 10 == 0


@pytest.mark.parametrize(("block_rows", "at_once", "scale"), [(7, 4, 1), (2048, 8192, 1), (16, 100, 3000)])
def test_equals_scoring_every_pair(spark, monkeypatch, block_rows, at_once, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    rows = [(i, label, [scale * x for x in v], anchor) for i, label, v, anchor in clustered(rng, 150, 6, 5)]
    same = [scale * 0.5] * 6
    rows += [(200 + i, i % 2, same, i == 0) for i in range(30)] + [(230, 0, same, True)] * 2
    # Rows that take no part, or do so with an odd vector.
    rows += [(300, None, same, True), (301, 1, None, True), (302, 1, [None] * 6, True), (303, 1, [float("nan")] * 6, True), (304, 1, [float("inf")] * 6, True)]
    rows += [(305, 1, [], True), (306, 2, [scale * 1.0], True), (None, 1, same, True), (307, 9, same, True), (308, 1, same, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as number", "'x' as vector", "2 as rank").repartition(5)
    found = hard_negatives.mine_hard_negatives(docs, anchors_at_once=at_once)
    assert in_order(found.collect()) == in_order(plainly_mined(rows))


def test_without_rows_or_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], False), (2, 2, [1.0], False)], SCHEMA)
    for some in (rows, rows.where("vec_id = 0")):
        found = hard_negatives.mine_hard_negatives(some)
        assert found.count() == 0 and len(found.columns) == 6


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.indices((1 << bits,) * dims).reshape(dims, -1).T
    places = hard_negatives.hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    along = cells[np.argsort(places)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_blocks_far_from_an_anchor_are_not_needed():
    vectors = np.array([[100.0, 0.0]])
    anchors = hard_negatives.Anchors(np.array([0]), np.array([0]), np.array([1]), vectors, np.array([[8000]]), np.array([[10000]]), alike=False)
    for low, high, needed in (([2, 90, -5], [2, 95, 5], True), ([2, -9, 0], [2, 70, 9], False), ([2, 110, 0], [2, 120, 9], False), ([1, 90, 0], [1, 95, 0], False)):
        assert anchors.may_need(np.array(low), np.array(high), anchors.low).tolist() == [needed]
