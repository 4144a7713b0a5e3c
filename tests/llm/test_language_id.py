"""Gradients against differences, and languages of documents that were not learned from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language_id as languages


def test_gradients_equal_differences():
    weights = {name: w.astype(float) for name, w in languages.new_weights(3, 4).items()}
    symbols = np.random.default_rng(0).integers(0, 5, (4, 6))
    wanted = np.array([0, 1, 2, 0, 1, 2])
    _, slopes = languages.gradients(weights, symbols, wanted)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        loss = []
        for step in (0.01, -0.01):
            moved = {n: w.copy() for n, w in weights.items()}
            moved[name][at] += step
            loss.append(languages.gradients(moved, symbols, wanted)[0])
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(slope[at], rel=1e-3)


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learned = languages.learn_languages(docs.where("doc_id % 4 > 0"))
    held_out = docs.where("doc_id % 4 = 0")
    rows = languages.identify(held_out, learned, ["lang"]).collect()
    assert sum(r.lang_pred == r.row.lang for r in rows) / len(rows) > 0.95
    assert all(0 < r.score <= 1 for r in rows)


def test_common_copies_and_rare_languages(spark):
    # Made-up languages: two texts of which there are very many copies, and a third with one document.
    rows = [("a", "ab ba baab " * 9)] * 9000 + [("b", "xy yx yxxy " * 9)] * 9000 + [("c", "mn nm nmmn " * 9)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    learned = languages.learn_languages(docs, documents_each=5)
    assert learned.languages == ("a", "b", "c")
    found = languages.identify(docs.distinct(), learned, ["lang"]).collect()
    assert len(found) == 3 and all(r.lang_pred == r.row.lang for r in found)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 34!", "b"), (None, "ab ba " * 9, "a"), (4, "xy yx " * 9, "b"), (4, "xy yx " * 9, None), (5, "xy" * 99_999, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.monotonically_increasing_id())
    found = [r.lang_pred for r in languages.identify(docs, languages.learn_languages(docs), ["score"]).sort("row.score").collect()]
    assert found == ["und", "und", "und", "a", "b", "b", "b"]
    assert languages.learn_languages(docs.where("lang is null")) is None
    assert {r.lang_pred for r in languages.identify(docs, None, ["doc_id"]).collect()} == {"und"}
    assert languages.identify(docs.limit(0), None, ["doc_id"]).count() == 0
