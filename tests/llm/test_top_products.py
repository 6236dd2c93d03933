import random

import numpy as np
import pytest

from tallyho.llm import top_products
from tallyho.llm.top_products import top_inner_products, whole_components

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, vectors, k):
    found = []
    for query, x in queries:
        scores = [(-sum(a * b for a, b in zip(x, y, strict=False)), i) for i, y in vectors if i != query]
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("spread", [1, 50])
def test_same_as_all_products(spark, monkeypatch, spread):
    """Many ties, copies, shorter vectors and several blocks, slices and tiles."""
    monkeypatch.setattr(top_products, "QUERY_NUMBERS", 400)
    monkeypatch.setattr(top_products, "SLICE_PER_ROOT", 10)
    rng = random.Random(spread)
    vectors = [(i, [rng.randint(-spread, spread) * (9 - j % 9) for j in range(12 if i % 7 else 5)]) for i in range(1200)]
    vectors += [(i, [3] * 12) for i in range(2000, 2400)]
    table = spark.createDataFrame(vectors, SCHEMA)
    got = rows(top_inner_products(table.where("vec_id % 20 = 0"), table, 7))
    assert got == brute_force([v for v in vectors if v[0] % 20 == 0], vectors, 7)


def test_scores_beyond_what_a_double_holds(spark):
    big = 1 << 30
    vectors = [(i, [big + i, big - 3 * i]) for i in range(30)]
    table = spark.createDataFrame(vectors, SCHEMA)
    assert rows(top_inner_products(table, table, 4)) == brute_force(vectors, vectors, 4)


def test_short_vectors_of_the_table_are_dropped_unseen():
    rng = np.random.default_rng(3)
    long, short = rng.integers(-99, 99, (50, 8)), rng.integers(-2, 2, (50, 8))
    turn = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    best = top_products.Best(np.arange(10), rng.integers(-99, 99, (10, 8)), turn, 3)
    best.offer(np.arange(100, 150), top_products._Turned(long, turn))
    kept, best._keep = best.score.copy(), None
    best.offer(np.arange(200, 250), top_products._Turned(short, turn))
    assert (best.score == kept).all()


def test_odd_rows(spark):
    table = spark.createDataFrame(
        [(0, [1.0, 0.5]), (1, [0.26, -0.26]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [9.0, 9.0]), (6, [1.0, 0.5]), (6, [1.0, 0.5])],
        "vec_id long, embedding array<float>",
    )
    vectors = table.select("vec_id", whole_components(table.embedding, 4).alias("vector"), table.vec_id.alias("score"))
    # Components round down: -0.26 * 4 is -2.
    assert rows(top_inner_products(vectors.where("vec_id = 0"), vectors, 5)) == [(0, 1, 6, 20), (0, 2, 6, 20), (0, 3, 1, 0)]
    assert rows(top_inner_products(vectors.where("vec_id = 9"), vectors, 5)) == []
    assert rows(top_inner_products(vectors, vectors.where("vec_id = 9"), 5)) == []
