"""Removed bytes against a brute-force search for every string."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.repeated_text import _SEEDS, _compare_stretches, _pack, remove_repeats, without_repeats


def brute_force(docs, size):
    """docs: (doc_id, bytes), ids unique.  Removed places by document."""
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            string = text[at : at + size]
            if string in seen:
                gone[at : at + size] = True
            seen.add(string)
        removed[doc_id] = gone
    return removed


def made_up_documents(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(14, 80))) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rng.choice(passages)[rng.randint(0, 30) :] if rng.random() < 0.6 else " ".join(map(str, rng.choices(range(99999), k=12)))]
        parts += [rng.choice(passages)[: rng.randint(60, 400)] for _ in range(rng.randint(0, 3))]
        docs.append((i * 3 % 60 + i // 20, "|".join(parts)))
    docs += [(100, "ab" * 300), (101, "x" * 450), (102, "x" * 99), (103, ""), (104, docs[0][1]), (105, docs[0][1] + "!")]
    return list(dict(docs).items())


@pytest.mark.parametrize(("seed", "most_rows"), [(1, 1000), (2, 1000), (1, 3), (2, 1)])
def test_exactly_the_repeated_bytes_go(spark, seed, most_rows):
    docs = made_up_documents(seed)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    wanted = brute_force([(i, t.encode()) for i, t in docs], 100)
    texts = dict(docs)
    assert any(w.any() for w in wanted.values())
    for row in without_repeats(table, ["doc_id"], most_rows=most_rows).collect():
        gone = np.zeros(row.n_bytes, bool)
        for span in row.removed:
            assert not gone[max(0, span["start"] - 1) : span["end"] + 1].any()
            gone[span["start"] : span["end"]] = True
        doc_id = row.row.doc_id
        assert (gone == wanted[doc_id]).all(), doc_id
        assert bytes(row.left) == np.frombuffer(texts[doc_id].encode(), np.uint8)[~gone].tobytes()


def test_rows_of_a_common_seed_are_not_gathered():
    read = 0

    def batches():
        nonlocal read
        for read in range(1, 101):
            rows = np.zeros(50, _SEEDS)
            rows["seed"], rows["doc"] = 7, np.arange(50) + 50 * read
            rows["stretch"] = rows["doc"]
            yield pa.RecordBatch.from_pydict({"seeds": [_pack(rows)], "repeats": [b""]})

    passed = 0
    for batch in _compare_stretches(100, gathered=200)(batches()):
        assert batch.column("common").to_pylist() == [True] * batch.num_rows
        passed += batch.num_rows
        assert 50 * read - passed <= 200
    assert passed == 5000


def test_odd_rows(spark):
    passage = "é" + " ".join(f"wörd{i}" for i in range(40))
    rows = [(2, passage, 9, "a"), (2, passage, 9, "b"), (None, "Z" + passage, 9, "c"), (1, None, 0, "d"), (3, "", 0, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, left string")
    kept = {r.left: r for r in remove_repeats(docs).collect()}
    assert kept["a"].text == kept["b"].text == passage and kept["a"].n_chars == len(passage)
    assert kept["c"].text == "Z" and kept["c"].n_chars == 1
    assert kept["d"].text is None and kept["e"].text == ""
    assert remove_repeats(docs.limit(0)).count() == 0
