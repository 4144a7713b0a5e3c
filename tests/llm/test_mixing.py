"""Targets against a plain resharing loop, and how near the words taken come to them."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlake.llm.mixing import balance, mix_sources, mixed_documents


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        for s in above:
            target[s] = float(most * sizes[s])
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def test_words_taken_come_near_their_targets(spark):
    rng = random.Random(2)
    docs = []
    for source, count in (("a", 1500), ("b", 20), ("é", 400), (None, 300), ("c", 700), ("alike", 200)):
        for _ in range(count):
            size = 50 if source == "alike" else int(rng.lognormvariate(4, 1)) + 1
            docs.append((len(docs), "w " * size, source))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4)
    rows = mix_sources(table, ["doc_id", "source"]).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * r.copies
        target[r.row.source] = r.target
    wanted = plain_targets(sizes)
    for source in sizes:
        assert abs(target[source] - wanted[source]) < 1e-6 * wanted[source]
        assert abs(taken[source] - wanted[source]) < 0.02 * wanted[source] + 60, source
    again = mix_sources(table.repartition(7), ["doc_id", "source"]).collect()
    assert sorted((r.row.doc_id, r.copies) for r in rows) == sorted((r.row.doc_id, r.copies) for r in again)


def test_odd_rows(spark):
    rows = [(1, None, "a", 1), (2, "", "b", 2), (None, "x y", None, 3), (3, "x y z", "c", 4), (3, "x y z", "c", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    found = mix_sources(docs, ["target"]).collect()
    assert sorted(r.row.target for r in found) == [1, 2, 3, 4, 5]
    assert all(r.copies == 0 for r in found if r.size == 0)
    assert {r.target for r in mixed_documents(docs).collect()} <= {3, 4, 5}
    assert mix_sources(docs.limit(0), ["doc_id"]).count() == 0
    assert mixed_documents(docs.where("doc_id < 3")).count() == 0


@pytest.mark.parametrize("moved, within_limit", [(0.04, True), (0.2, False)])
def test_rates_keep_the_targets_and_the_length_of_documents(spark, moved, within_limit):
    rng = np.random.default_rng(5)
    docs = [(source, int(size)) for source, mean in (("long", 6), ("mixed", 5), ("short", 4)) for size in rng.lognormal(mean, 1, 400) + 1]
    table = spark.createDataFrame(docs, "source string, size long")
    source, size = np.array([s for s, _ in docs]), np.array([float(n) for _, n in docs])
    total = {s: size[source == s].sum() for s in ("long", "mixed", "short")}
    wanted = {"long": (1 - moved) * total["long"], "mixed": total["mixed"], "short": total["short"] + moved * total["long"]}
    targets = spark.createDataFrame([(s, int(total[s]), 400, float(wanted[s])) for s in total], "source string, source_size long, n_docs long, target double")
    settings, rate = balance(table.groupBy("source", "size").count().withColumnRenamed("count", "docs"), targets, 3, 1e-9)
    rates = {(r.source, r.size): r.rate for r in table.join(settings, "source").selectExpr("source", "size", f"{rate} as rate").collect()}
    found = np.array([rates[key] for key in docs])

    length = (size - size.mean()) / (size + size.mean())
    for s in total:
        assert np.isclose((found * size)[source == s].sum(), wanted[s])
    constant = np.array([wanted[s] / total[s] for s in source])
    shift = [abs(((rate - 1) * size * length).sum()) / size.sum() for rate in (constant, found)]
    assert shift[0] > 1e-3 and shift[1] < (1e-7 if within_limit else shift[0])
    assert found.max() <= 3 and all(np.ptp(found[source == s]) > 0.01 for s in total)

    # The same dual, solved by halving an interval.
    leeway = np.array([min(1, np.log(3 * total[s] / wanted[s]) / np.log(3)) for s in source])
    low, high = -np.log(3) / 2, np.log(3) / 2
    for _ in range(60):
        pull = (low + high) / 2
        tilted = np.exp(pull * leeway * length)
        plain = tilted * np.array([wanted[s] / (tilted * size)[source == s].sum() for s in total])[np.searchsorted(sorted(total), source)]
        low, high = (low, pull) if ((plain - 1) * size * length).sum() > 0 else (pull, high)
    assert np.allclose(found, plain, rtol=1e-6)


def test_one_copy_at_most_takes_every_document_once(spark):
    docs = spark.createDataFrame([(n, "w " * (n + 1), "ab"[n % 2]) for n in range(20)], "doc_id long, text string, source string")
    assert [r.copies for r in mix_sources(docs, ["doc_id"], (1,), 1).collect()] == [1] * 20
