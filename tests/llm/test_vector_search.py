"""Highest inner products against a product of every pair."""

import numpy as np
import pytest

from ledgerlake.llm import vector_search as search


def brute_force(rows, k):
    """rows: (vec_id, vector, is_query) without nulls."""
    out = []
    for at, (query, vector, asks) in enumerate(rows):
        if asks:
            scores = [(-sum(a * b for a, b in zip(vector, v)), i) for n, (i, v, _) in enumerate(rows) if n != at and len(v) == len(vector)]
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, rows, k):
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, is_query boolean")
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in search.highest_products(table, k).collect())


@pytest.mark.parametrize("limits", [(4096, 256), (150, 8)])
def test_results_equal_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(search, "BLOCK", limits[0])
    monkeypatch.setattr(search, "LEAF", limits[1])
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 300, (6, 8))
    points = np.floor(centres[rng.integers(0, 6, 500)] + rng.normal(0, 12, (500, 8))).astype(int)
    points[300:420] = points[0]
    rows = [(int(i), [int(x) for x in p], bool(i % 9 == 0)) for i, p in enumerate(points)]
    assert found(spark, rows, 5) == brute_force(rows, 5)


def test_no_product_exceeds_the_bound_of_its_nodes():
    rng = np.random.default_rng(1)
    points = np.rint(rng.normal(0, 50, (3000, 5)) + 400 * rng.integers(0, 3, (3000, 1))).astype(int)
    tree = search.cover_tree(points, np.arange(3000), np.arange(3000))
    nodes, leaves = [tree.root], []
    for node in nodes:
        nodes += node.children
        own = tree.points[node.start : node.end]
        assert np.sqrt(((own - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-9
        assert all(child.radius <= node.radius / 2 + 1e-9 for child in node.children)
        leaves += [(node.start, node.end)] if not node.children else []
    assert len(nodes) > 5 and sum(b - a for a, b in leaves) == 3000
    for a in nodes[:20]:
        for b in nodes[-20:]:
            products = tree.points[a.start : a.end] @ tree.points[b.start : b.end].T
            assert products.max() <= search.highest_product(a, b)


def test_odd_rows(spark):
    rows = [(1, [1, 2], True), (1, [1, 2], True), (2, [1, 2], False), (3, [5], True), (4, [3_000_000_000, 1], False), (5, [], True), (6, [2**30, 3], True)]
    kept = found(spark, [*rows, (None, [9, 9], True), (7, None, True), (8, [1, 1], None)], 3)
    assert kept == brute_force([*rows, (8, [1, 1], False)], 3)
    assert found(spark, rows[:1], 3) == []
    table = spark.createDataFrame([], "vec_id long, vector array<long>, is_query boolean")
    assert search.highest_products(table, 3).count() == 0
