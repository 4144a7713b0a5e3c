"""Hierarchical packing of documents into training windows of several lengths.

Documents are tokenized and closed with an end token.  Whole stretches of the
longest window become sequences of their own; the rest of each document is
routed to the smallest context-size tier that holds it.  Tiers are packed from
long to short: a window opened by a document of its tier is filled up with
documents of the shorter tiers, the last of which is cut at the window's end.
What remains at the end of a task is cut into full windows of falling powers of
two, so that no sequence needs padding.

Everything happens in one pass over the input partitions: there is no shuffle,
a task holds one block of documents at a time, and a repeated task yields the
same sequences.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.llm.stored import slices

PACKED_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, step_group long"
)
#: Room for the sequences (and step groups) of one task.
IDS_PER_TASK = 1 << 40

# Split pattern of the byte-level vocabulary, and a form without look-ahead that
# splits a text alike if no two white space characters meet in it.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT_SINGLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
_MEETING_SPACES = re.compile(r"\s\s")
# Latin, Greek, Cyrillic and common punctuation, whose character classes are the
# same in every Unicode version.
_BEYOND_COMMON = re.compile("[^\x00-\u036f\u0400-\u04ff\u2010-\u2027\u20ac]")


class FastTokenizer:
    """Ids of a byte-level BPE tokenizer file, as the file's own tokenizer gives them.

    Texts of common letters take tiktoken's faster encoder over the same
    vocabulary; other texts, and those that spell a special token, take the
    tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec.get("added_tokens", []) if t["content"]]
        # The vocabulary spells bytes as printable characters: the others follow from code point 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.any_spaces, self.single_spaces = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("any spaces", _SPLIT), ("single spaces", _SPLIT_SINGLE))
        )

    def encode(self, text: str) -> list[int]:
        if _BEYOND_COMMON.search(text) or any(token in text for token in self.special):
            return self.exact.encode(text, add_special_tokens=False).ids
        fast = self.any_spaces if _MEETING_SPACES.search(text) else self.single_spaces
        return fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> FastTokenizer:
    return FastTokenizer(path)


# A piece of a document: (row of the document in its block, first token, tokens).
Piece = tuple[int, int, int]


def pack_block(lengths: list[int], window: int, tiers: tuple[int, ...]) -> list[list[Piece]]:
    """Sequences of pieces that hold each token of a block once.

    Every sequence is exactly as long as one of the tiers, but for the last
    ones, whose lengths are falling powers of two.
    """
    sequences: list[list[Piece]] = []
    rest: list[tuple[int, int, int]] = []  # (tokens, row, first token), by tokens
    for row, length in enumerate(lengths):
        whole = length - length % window
        sequences += [[(row, at, window)] for at in range(0, whole, window)]
        if length > whole:
            rest.append((length - whole, row, whole))
    rest.sort()
    unfilled: list[Piece] = []
    for tier in sorted(tiers, reverse=True):
        shorter = tier // 2 if tier > min(tiers) else 0
        while rest and rest[-1][0] > shorter:
            size, row, start = rest.pop()
            sequence, gap = [(row, start, size)], tier - size
            while gap and rest:
                # the longest document that fits, else the shortest one, cut
                at = max(0, bisect_right(rest, (gap, len(lengths), 0)) - 1)
                size, row, start = rest.pop(at)
                used = min(size, gap)
                sequence.append((row, start, used))
                gap -= used
                if size > used:
                    left = (size - used, row, start + used)
                    rest.insert(bisect_right(rest, left), left)
            if gap:
                unfilled += sequence
            else:
                sequences.append(sequence)
    left = sum(size for _, _, size in unfilled)
    while left:
        room = min(window, 1 << (left.bit_length() - 1))
        left -= room
        sequence = []
        while room:
            row, start, size = unfilled.pop(0)
            used = min(size, room)
            sequence.append((row, start, used))
            room -= used
            if size > used:
                unfilled.insert(0, (row, start + used, size - used))
        sequences.append(sequence)
    return sequences


def balanced_groups(sizes: list[int], group_tokens: int) -> list[int]:
    """A group for each sequence so that groups hold nearly equal numbers of tokens."""
    groups = max(1, round(sum(sizes) / group_tokens))
    loads = [(0, group) for group in range(groups)]
    out = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, group = heapq.heappop(loads)
        out[at] = group
        heapq.heappush(loads, (load + sizes[at], group))
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    shortest: int = 256,
    end_id: int = 1,
    block_tokens: int = 4_000_000,
    step_tokens: int = 65_536,
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    One row per piece of a document: its place in the document (``start``,
    ``length`` of ``doc_tokens``), its token ids as little-endian 32-bit
    numbers, and its place in a sequence.  ``step_group`` deals sequences of all
    lengths into training steps of about ``step_tokens`` tokens each.

    A null text counts as empty: only the end token remains.  A null ``doc_id``
    is kept; rows with equal ids or texts are packed like any others.  Other
    columns are ignored.  An empty table gives an empty result.  ``window`` and
    ``shortest`` are powers of two.
    """
    if window & (window - 1) or shortest & (shortest - 1) or not 0 < shortest <= window:
        raise ValueError("window and shortest must be powers of two, shortest the smaller")
    tiers = tuple(shortest << k for k in range((window // shortest).bit_length()))

    def rows_of(block: list[tuple[int | None, np.ndarray]], first_sequence: int, first_group: int):
        sequences = pack_block([len(ids) for _, ids in block], window, tiers)
        sizes = [sum(size for _, _, size in s) for s in sequences]
        groups = balanced_groups(sizes, step_tokens)
        out: list[list] = [[] for _ in range(9)]
        for number, (sequence, total, group) in enumerate(zip(sequences, sizes, groups)):
            offset = 0
            for row, start, size in sequence:
                doc_id, ids = block[row]
                piece = ids[start : start + size].astype("<u4").tobytes()
                values = (doc_id, start, size, piece, len(ids), first_sequence + number, offset, total, first_group + group)
                for column, value in zip(out, values):
                    column.append(value)
                offset += size
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 5
        arrays = [pa.array(values, kind) for values, kind in zip(out, kinds)]
        names = [field.split(" ")[0] for field in PACKED_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays(arrays, names), len(sequences), max(groups, default=-1) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        sequence = group = TaskContext.get().partitionId() * IDS_PER_TASK
        block: list[tuple[int | None, np.ndarray]] = []
        held = 0
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*tokenizer.encode(text or ""), end_id], np.uint32)
                block.append((doc_id, ids))
                held += len(ids)
                if held >= block_tokens:
                    out, sequences, groups = rows_of(block, sequence, group)
                    sequence, group, block, held = sequence + sequences, group + groups, [], 0
                    yield out
        if block:
            yield rows_of(block, sequence, group)[0]

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return columns.mapInArrow(pack, PACKED_SCHEMA)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
