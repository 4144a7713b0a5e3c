"""Text counts against a plain recount, and the learned list on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules as rules

TEXTS = [
    "", " \n ", "one two three", "a b c d e a b c d e f", "x y\nx y\n\n x y\n", "a a a a a a a", "HI!! # THERE $ you",
    "a b c d e " * 40, "é è \x1c o | p", "one\n" * 12,
]


def recount(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("text", TEXTS)
def test_counts(text):
    assert rules.measure(text)[:5] == recount(text)


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(1)
    values = {"n_words": rng.uniform(0, 100, 3000), "mean_word_chars": rng.uniform(0, 10, 3000)}
    bad = (values["n_words"] > 60) & (values["mean_word_chars"] <= 4)
    learned = rules.learn_rules(values, bad)
    hit = np.zeros(3000, bool)
    for rule in learned:
        hit[rules._covered(rule, values, np.arange(3000))] = True
    assert (hit == bad).mean() > 0.98


def test_verdicts_agree_with_labels_that_were_not_used(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = F.col("doc_id") % 3 == 0
    verdicts = rules.judge(docs, labels.where(~held_out), ["doc_id"]).select("row.doc_id", "kept", "base_failed")
    rows = verdicts.join(labels.where(held_out), "doc_id").where("not base_failed").collect()
    assert len(rows) > 80
    assert sum(r.kept == (r.quality == 1) for r in rows) / len(rows) > 0.93


def test_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (None, good, "c"), (3, good, "d"), (3, good, "d"), (4, "w " * 60_000, "e")],
        "doc_id long, text string, kept string",
    )
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = rules.keep_good(docs, none).collect()
    assert sorted(r.kept for r in rows) == ["c", "d", "d"]
    assert rules.keep_good(docs.limit(0), none).count() == 0
    labels = spark.createDataFrame([(3, 1), (4, 0)], "doc_id long, quality int")
    assert rules.keep_good(docs.withColumn("bad", F.lit("x")).withColumn("quality", F.lit(0)), labels).where("bad = 'x'").count() > 0
