"""Packing against the tokenizer's own ids: each token once, gapless sequences, no padding."""

import numpy as np
import pytest

from ledgerlake.llm.packing import FastTokenizer, balanced_groups, default_tokenizer, pack_block, pack_documents

TEXTS = [
    "Plain words, it's 12 o'clock.", "  two  spaces \n\n and\ttabs ", "", " ", None, "<|endoftext|> spelled out",
    "日本語 と emoji 🙂", "a\x1f\x1fb \x85 c d", "word " * 9000, "same text", "same text", "x" * 5000,
]


def test_ids_equal_those_of_the_tokenizer_file():
    tokenizer = FastTokenizer(default_tokenizer())
    common = [chr(c) for c in [*range(0x370), *range(0x400, 0x500), *range(0x2010, 0x2028), 0x20AC]]
    for text in [t or "" for t in TEXTS] + [f"a{c}b {c}c 1{c}2{c}{c} {c}" for c in common]:
        assert tokenizer.encode(text) == tokenizer.exact.encode(text, add_special_tokens=False).ids, repr(text[:40])


@pytest.mark.parametrize("lengths", [[], [1], [2048], [5000, 3, 3, 700], list(range(1, 900, 7)), [300] * 50])
def test_a_block_is_cut_into_full_windows(lengths):
    sequences = pack_block(lengths, 2048, (256, 512, 1024, 2048))
    covered = [np.zeros(n, int) for n in lengths]
    for sequence in sequences:
        total = sum(size for _, _, size in sequence)
        assert total <= 2048 and total & (total - 1) == 0
        for row, start, size in sequence:
            assert size > 0
            covered[row][start : start + size] += 1
    assert all((c == 1).all() for c in covered)


def test_groups_are_balanced():
    sizes = [2048] * 40 + [1024] * 30 + [256] * 17
    groups = balanced_groups(sizes, 16384)
    loads = np.bincount(groups, weights=sizes)
    assert loads.max() - loads.min() <= 2048


def test_pieces_hold_every_token_once(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no number", "x"), (3, "a repeated number", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = [r.asDict() for r in pack_documents(docs, default_tokenizer()).collect()]
    exact = FastTokenizer(default_tokenizer()).exact
    wanted = sorted(
        ((i if i is not None else -1), tuple([*exact.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, _ in rows
    )
    by_doc: dict = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        by_doc.setdefault((p["doc_id"], p["doc_tokens"]), []).append(p)
    found = []
    for (doc_id, tokens), parts in by_doc.items():
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in parts])
        assert [p["length"] for p in parts] == [len(p["ids"]) // 4 for p in parts]
        assert len(ids) % tokens == 0
        if len(ids) == tokens:
            found.append((doc_id if doc_id is not None else -1, tuple(ids.tolist())))
    assert sorted(found) == wanted
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == parts[0]["sequence_tokens"] <= 2048


def test_an_empty_table_gives_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
