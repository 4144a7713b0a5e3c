"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np

from ledgerlake.llm.periodic_runs import find_runs, periodic_runs
from ledgerlake.llm.queries import run_digests


def all_runs(words, shortest=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def looping_words(rng):
    """Made-up words with loops, loops within loops and a few changed words."""
    words = rng.choices("abc", k=rng.randint(0, 12))
    for _ in range(rng.randint(0, 3)):
        part = rng.choices("abcd", k=rng.randint(1, 9))
        if rng.random() < 0.4:
            part = part[:2] * rng.randint(3, 6) + part
        words += part * rng.randint(1, 7) + part[: rng.randint(0, len(part))]
    if words and rng.random() < 0.3:
        words[rng.randrange(len(words))] = "x"
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(11)
    for shortest, repeats in ((6, 4), (3, 3), (1, 5)):
        texts = [looping_words(rng) for _ in range(400)]
        words = np.array([ord(w) for text in texts for w in text], np.int64)
        owner = np.repeat(np.arange(len(texts)), [*map(len, texts)])
        edges = np.cumsum([0, *map(len, texts)])
        expected = [(int(edges[i]) + s, n, p) for i, text in enumerate(texts) for s, n, p in all_runs(text, shortest, repeats)]
        assert [*zip(*(part.tolist() for part in find_runs(words, owner, shortest, repeats)))] == expected
        assert len(expected) > 100


def test_odd_rows_and_digests(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 300_000, "日 é\x0b" * 9, *(" ".join(looping_words(rng)) for _ in range(60))]
    rows = [(i, text, "x") for i, text in enumerate([*texts, texts[5]])] + [(None, "b b b b b b b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in run_digests(docs).collect()}
    left = {r.row.doc_id: r for r in periodic_runs(docs, ["doc_id", "runs"]).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for number, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        row = found[number]
        assert left[number].n_words == len(words) and left[number].collapsed == " ".join(collapsed(words, runs))
        assert row.n_runs == len(runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert row.collapsed_sha256 == sha(" ".join(collapsed(words, runs)))
    assert periodic_runs(docs.limit(0), ["doc_id"]).count() == 0
