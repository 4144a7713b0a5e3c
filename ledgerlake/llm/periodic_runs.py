"""Runs of words that repeat with a fixed period, such as looping model output.

Words are read in order.  Where the words that end at one place occurred
earlier, the match at that lag grows by one word; a lag that fails to match ends
its diagonal, which is a run if it grew long enough.

Following every earlier occurrence of every word would take quadratic time in
long or monotonous texts.  A run that shows its period ``q`` at least twice over
has a simpler mark: whatever ``context`` of ``q`` to ``2q - 1`` words ends in
it, the nearest earlier occurrence of that context lies exactly ``q`` words
back.  So contexts of 1, 2, 4, ... words are looked up, each place has one lag
per context, and only words whose shorter contexts occur twice go on to the
next.  This finds every run, in time that grows with the length of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.hashing import changes
from ledgerlake.llm.stored import slices

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal keys get equal numbers.  Also each place's nearest earlier equal (-1: none), and which keys occur twice."""
    order = np.argsort(keys, kind="stable")
    new = changes(keys[order])
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    before = np.full(len(keys), -1, np.int64)
    before[order[1:]] = np.where(new[1:], -1, order[:-1])
    twice = np.empty(len(keys), bool)
    twice[order] = ~(new & np.append(new[1:], True))
    return number, before, twice


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start, then period.

    ``words`` holds the words of all texts as numbers, one text after another;
    ``text`` says which text each belongs to.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    place = np.arange(len(words))
    # Words that end a context of the present size which occurs twice in their text, and the context's number.
    number, before, twice = _numbered(text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
    context = 1
    while len(place):
        lag = np.where(before >= 0, place - place[before], 0)
        lag[(lag > context) | (2 * lag <= context)] = 0
        # A diagonal goes on while neighbouring words match at the same lag.
        first = np.flatnonzero(changes(lag) | (np.diff(place, prepend=-2) != 1))
        last = np.append(first[1:], len(place)) - 1
        period = lag[first]
        length = place[last] - place[first] + context + period
        ends = (period > 0) & (length >= np.maximum(shortest, repeats * period))
        found.append((place[last[ends]] - length[ends] + 1, length[ends], period[ends]))

        # The context of twice the size is this one and the one that ends where it starts.
        place, number = place[twice], number[twice]
        front = np.searchsorted(place, place - context)
        joined = place[np.minimum(front, len(place) - 1)] == place - context if len(place) else np.zeros(0, bool)
        keys = number[front[joined]] * (int(number.max(initial=0)) + 1) + number[joined]
        place = place[joined]
        number, before, twice = _numbered(keys)
        context *= 2
    start, length, period = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, keep: list[str], shortest: int = 6, repeats: int = 4) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``n_words``, ``runs`` and the ``collapsed`` text of each ``text``.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, for the smallest such period.  It holds at least ``shortest`` words
    and ``repeats`` periods (three or more); ``start`` counts words from 0.  Runs
    come by start, then period.  ``collapsed`` joins by single spaces the words
    that stay when every run is cut down to its first period.

    Words end at ASCII white space.  A null text counts as empty: no words, no
    runs, an empty ``collapsed``.  Rows are treated one by one, repeated ones
    too; an empty table gives an empty result.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3")
    whole = docs.select(F.struct(*keep).alias("row"), "text")
    schema = T.StructType([
        whole.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType()),
    ])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4_000_000):
            texts = [(text or b"").split() for text in batch.column("text").cast(pa.binary()).to_pylist()]
            counts = np.array([*map(len, texts)], np.int64)
            edges = np.append(0, np.cumsum(counts))
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            words = np.concatenate([np.fromiter(map(numbers.__getitem__, text), np.int64, len(text)) for text in texts])
            start, length, period = find_runs(words, np.repeat(np.arange(len(texts)), counts), shortest, repeats)

            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            stays = np.cumsum(cover)[:-1] == 0
            own = np.searchsorted(start, edges)
            collapsed = []
            for number, text in enumerate(texts):
                if own[number] < own[number + 1]:
                    text = [text[i] for i in np.flatnonzero(stays[edges[number] : edges[number + 1]])]
                collapsed.append(b" ".join(text))
            start = start - edges[np.searchsorted(edges, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(part) for part in (start, length, period)], RUN.names)
            arrays = [
                batch.column("row"), pa.array(counts), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs),
                pa.array(collapsed, pa.binary()).view(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return whole.mapInArrow(find, schema)
