"""Shards against their laws: every document once, contiguous, gapless and nearly equal in bytes."""

import random
from collections import Counter, defaultdict

from ledgerlake.llm.sharding import place_in_shards


def test_shards_are_near_equal_and_gapless(spark):
    rng = random.Random(12)
    # A third of the rows are copies of one text; some texts are null, empty or long.
    texts = ["copy of a page"] * 300 + [None, "", "é" * 40_000] + ["w" * rng.randint(0, 900) for _ in range(600)]
    rows = [(i if i % 97 else None, text, "x") for i, text in enumerate(texts)] + [(5, texts[5], "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    for shards in (1, 8, 50):
        placed = place_in_shards(docs, ["doc_id", "text", "shard"], shards).collect()
        assert Counter((r.row.doc_id, r.row.text) for r in placed) == Counter((i, t) for i, t, _ in rows)
        assert all(r.size == len((r.row.text or "").encode()) + 1 for r in placed)
        slots, sizes, copies = defaultdict(list), Counter(), set()
        for r in placed:
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r.size
            if r.row.text == texts[0]:
                copies.add(r.shard)
        assert all(sorted(found) == [*range(len(found))] for found in slots.values())
        assert set(slots) <= {*range(shards)}
        share, longest = sum(sizes.values()) / shards, max(r.size for r in placed)
        assert all(abs(sizes[shard] - share) <= longest for shard in range(shards))
        assert max(copies) - min(copies) < len(copies)


def test_few_documents_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert len(place_in_shards(docs, ["doc_id"], 8).collect()) == 2
    assert place_in_shards(docs.limit(0), ["doc_id"], 8).count() == 0
