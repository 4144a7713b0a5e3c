"""Collocations against counts of every phrase of every piece."""

import random
import re
from collections import Counter, defaultdict

from ledgerlake.llm import collocations as phrases


def brute_force(rows, often, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for m in range(1, min(5, len(words) - i) + 1):
                    counts[lang][tuple(words[i : i + m])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= often}
        inside = Counter()
        for p, a in found.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i : i + m]] = max(inside[p[i : i + m]], a)
        scored = []
        for p, a in found.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if inside[p] < a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def some_rows(rng):
    vocabulary = "the of The cat DOG é 日本 \x1f - sat on a-mat".split(" ")
    rows = []
    for number in range(300):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", "", ",", ".", "\n", "\t"]) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.4:
            words += ["New", "York", "City"] * rng.randint(1, 4)
        rows.append((number, rng.choice(["en", "de", None, "x\ny"]), " ".join(words)))
    return [*rows, *rows[:30], (None, "en", None), (1, "", ""), (7, "en", "the the " * 20_000), (8, "en", "w" * 100_000)]


def test_equal_to_counting_every_phrase(spark, monkeypatch):
    rows = some_rows(random.Random(13))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    for often, top, words, sampled in ((5, 2000, 2_000_000, 20_000), (20, 7, 500, 100), (3, 50, 3000, 20_000)):
        monkeypatch.setattr(phrases, "BUCKET_WORDS", words)
        monkeypatch.setattr(phrases, "SAMPLED_DOCS", sampled)
        found = phrases.collocations(docs, often, top).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, often, top)
        assert len(found) > 15


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    a, n = 3_000_000_000_007, 90_000_000_000_019
    left, right = 4_000_000_000_037, 5_000_000_000_053
    counts = [("en", "", 1, n), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words long, times long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, often: table)
    (row,) = phrases.collocations(None).collect()
    assert row.score == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
