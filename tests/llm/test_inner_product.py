import numpy as np
import pytest
from pyspark.sql import functions as F

from wormwise.llm import inner_product


def plain(ids, vectors, asks, k):
    """All products, sorted."""
    out = []
    for i, q in zip(ids, vectors):
        if asks(i):
            best = sorted((-int(q @ v), int(j)) for j, v in zip(ids, vectors) if j != i)[:k]
            out += [(int(i), n + 1, j, -s) for n, (s, j) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 512), (64, 16)])
def test_equals_brute_force_with_ties(spark, monkeypatch, blocks):
    monkeypatch.setattr(inner_product, "BLOCK", blocks[0])
    monkeypatch.setattr(inner_product, "QUERIES", blocks[1])
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (600, 24)) * rng.integers(1, 9, (600, 1))
    vectors[100:160] = vectors[100]  # copies tie
    vectors[300] = 0
    ids = rng.permutation(600)
    rows = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], "vec_id long, embedding array<long>, score string")
    found = inner_product.top_k(rows, F.col("vec_id") % 7 == 0).collect()
    assert sorted(map(tuple, found)) == plain(ids, vectors, lambda i: i % 7 == 0, 10)


def test_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, [0.25, -1.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [-0.0004, 2.0]), (None, [1.0, 1.0]), (0, [1.0, 0.5])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    docs = docs.select("vec_id", inner_product.quantized(F.col("embedding")).alias("embedding"))
    found = inner_product.top_k(docs, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 6, 1024 * -1 + 512 * 2048), (0, 2, 1, 1024 * 256 - 512 * 1024)]
    assert inner_product.top_k(docs.limit(0), F.col("vec_id") == 0).count() == 0
    assert inner_product.top_k(docs, F.lit(False)).count() == 0
