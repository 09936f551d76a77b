import numpy as np
import pytest
from pyspark.sql import functions as F

from wormwise.llm import hard_negatives


def plain(rows, asks):
    """All products of each anchor, sorted."""
    rows = [(i, label, np.array(v)) for i, label, v in rows if None not in (i, label, v)]
    out = []
    for at, (i, label, q) in enumerate(rows):
        if not asks(i):
            continue
        others = sorted((-int(q @ v), j, own == label) for n, (j, own, v) in enumerate(rows) if n != at)
        for score, positive, _ in [o for o in others if o[2]][:5]:
            near = [(-s, j) for s, j, same in others if not same and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out += [(i, positive, rank + 1, j, -score, s) for rank, (s, j) in enumerate(near)]
    return sorted(out)


def found(spark, rows, asks):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<long>, score string").repartition(3)
    return sorted(map(tuple, hard_negatives.mine(docs, asks).collect()))


@pytest.mark.parametrize("sizes", [(16_384, 2_048, 1_024), (100, 16, 8)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("PART", "ANCHORS", "STEP"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (12, 10))
    vectors = centres[rng.integers(0, 12, 700)] + rng.integers(-25, 25, (700, 10))
    vectors[200:420] = vectors[200]  # many copies tie
    vectors[5] = 0
    labels = rng.integers(0, 4, 700)
    rows = [(int(i), int(label), v.tolist()) for i, label, v in zip(rng.permutation(700), labels, vectors)]
    assert found(spark, rows, F.col("vec_id") % 9 == 0) == plain(rows, lambda i: i % 9 == 0)


def test_cells_come_by_falling_bound_and_cover_all_rows():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(c, 1, (150, 6)) for c in (-9, 0, 9)])
    numbers = np.arange(len(vectors))
    index = hard_negatives.Index(hard_negatives.Rows(numbers, numbers, numbers, vectors), hard_negatives.codebooks(vectors, 5))
    seen, anchor = [], vectors[3]
    scores = index.rows.vector @ anchor
    for bound, places in index.visit(anchor):
        seen += places.tolist()
        assert scores[np.setdiff1d(numbers, seen)].max(initial=-np.inf) <= bound or len(seen) == len(numbers)
    assert sorted(seen) == numbers.tolist()


def test_far_anchors_are_settled_without_visiting_every_cell(monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP", 1)
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(0, 1, (200, 4)) + np.eye(4)[c] * 100 for c in range(4)]).round()
    numbers = np.arange(800)
    index = hard_negatives.Index(hard_negatives.Rows(numbers, numbers, numbers % 2, vectors), hard_negatives.codebooks(vectors, 4))
    visited = []
    visit = index.visit
    monkeypatch.setattr(index, "visit", lambda anchor: (visited.append(len(places)) or (bound, places) for bound, places in visit(anchor)))
    hard_negatives.positives(index, 0, 0, vectors[0], 5)
    assert sum(visited) <= 400


def test_odd_rows(spark):
    rows = [(0, 1, [4, 2]), (1, 1, [3, 3]), (2, 2, [2, 2]), (3, None, [2, 2]), (4, 2, None), (None, 2, [2, 2]), (2, 2, [2, 2]), (0, 1, [4, 2]),
            (5, 2, [3]), (6, 3, []), (7, 2, [-1, -5]), (8, 9, [1, 1])]
    padded = [(i, label, None if v is None else (v + [0, 0])[:2]) for i, label, v in rows]
    for asks in (lambda i: i == 0, lambda i: i >= 0):
        assert found(spark, rows, asks(F.col("vec_id"))) == plain(padded, asks)
    assert found(spark, rows[:1], F.lit(True)) == found(spark, rows, F.lit(False)) == []
