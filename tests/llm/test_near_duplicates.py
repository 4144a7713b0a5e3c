"""Links and classes against the Jaccard similarity of every pair."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import near_duplicates as near


def shingles(text):
    words = text.split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def made_up_documents():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    docs = []
    for _ in range(16):
        base = [word() for _ in range(rng.choice([4, 12, 60, 300]))]
        for _ in range(rng.randint(4, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    docs += ["one two", "one  two", "one two three", "same text here"] * 2
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("limits", [(1024, 2048), (3, 4)])
def test_no_link_is_lost_or_made_up(spark, monkeypatch, limits):
    monkeypatch.setattr(near, "MOST_COMPARED", limits[0])
    monkeypatch.setattr(near, "BLOCK", limits[1])
    docs = made_up_documents()
    sets = {text: shingles(text) for _, text in docs}
    links = {text: set() for text in sets}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    least = {text: min(i for i, t in docs if t == text) for text in sets}
    changed = True
    while changed:
        changed = False
        for a in links:
            low = min([least[a], *(least[b] for b in links[a])])
            changed |= low < least[a]
            least[a] = low
    assert sum(map(len, links.values())) > 100
    found = near.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (least[t], len(links[t])) for i, t in docs}


def test_a_pair_is_dropped_only_when_hopeless():
    rng = np.random.default_rng(0)
    for seen in (16, 32, 112):
        equal = rng.binomial(seen, 0.8, 100_000)
        assert (equal >= near.least_matches(seen, 0.8, 1e-7)).all()
        assert near.least_matches(seen, 0.8, 1e-7) > seen // 8


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None, 5), (2, "", 5), (3, " ", 5), (4, "a b", 5), (4, "a b", 6), (5, "a b", 7), (None, "a b", 8), (None, "c", 9), (6, long, 1), (7, long + " x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id long")
    found = sorted((r.doc_id or 0, r.class_id or 0, r.n_links, r.n_copies) for r in near.near_duplicate_classes(docs).collect())
    assert found == [(0, 0, 0, 1), (0, 4, 0, 4), (1, 1, 0, 1), (2, 2, 0, 1), (3, 3, 0, 1), (4, 4, 0, 4), (4, 4, 0, 4), (5, 4, 0, 4), (6, 6, 1, 1), (7, 6, 1, 1)]
    assert sorted(r.class_id for r in near.keep_one_per_class(docs).collect()) == [1, 5, 5, 5, 5, 9]
    assert near.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_document_stays_where_ids_are_shared(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(1, long), (2, long + " x"), (2, "another text"), (None, "no id"), (None, "no id"), (3, long), (4, "same"), (4, "same"), (5, None)]
    kept = near.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, long), (2, "another text"), (None, "no id"), (4, "same"), (5, None)} and len(kept) == 5
