"""Near-duplicate join: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every text gets MinHash values.  Texts that agree in a band of them meet in
   one place, where their values are compared bit by bit: a pair is dropped as
   soon as the posterior probability that it reaches the threshold falls below
   a tolerance.  The rest is passed on as groups, not as pairs.
2. Groups that share texts are joined.  Within each group, which holds all its
   pairs that may be alike, the comparison goes on over more values, and what
   is left is verified exactly on the shingles.  Large groups are dealt out as
   pairs of blocks, so no task holds more than two blocks.
3. Verified links are counted per text and joined into classes.

Exact copies are one text throughout and are never paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import byte_sums, changes, inverse_powers, mixed
from ledgerlake.llm.stored import slices, stored
from ledgerlake.operators.graph import connected_labels

SHINGLE = 5
#: At similarity 0.8, a pair meets in none of 36 bands of 5 with probability 6e-7.
BANDS, BAND_ROWS = 36, 5
#: Further values, of which each band carries the low bytes.
CARRIED = 32
#: Texts that meet in one band are compared pair by pair up to this number; more are passed on as one group.
MOST_COMPARED = 1024
BLOCK = 2048

_MEETING = np.dtype([("band", "<u8"), ("text_key", "<i8"), ("values", "u1", CARRIED)])
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles_of(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one has none."""
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(_IS_SPACE[data].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = byte_sums(data)
    words = mixed((sums[ends] - sums[starts]) * inverse_powers(len(data))[starts])
    size = min(SHINGLE, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mixed(out + words[k : len(words) - size + 1 + k])
    return np.unique(out)


@lru_cache(maxsize=1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    count = BANDS * BAND_ROWS + CARRIED
    return rng.integers(0, 1 << 31, count).astype(np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, count).astype(np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles."""
    factors, terms = _multipliers()
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):
        values = short[start : start + 512, None] * factors
        values += terms
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(low, values.min(axis=0), out=low)
    return low


@lru_cache(maxsize=64)
def least_matches(seen: int, threshold: float, tolerance: float) -> int:
    """Fewest of ``seen`` equal values at which a pair may still reach the threshold.

    With a uniform prior, the posterior probability of a similarity above
    ``threshold`` after ``m`` equal values is that of at most ``m`` successes
    in ``seen + 1`` trials.
    """
    total = 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * threshold**m * (1 - threshold) ** (seen + 1 - m)
        if total >= tolerance:
            return m
    return seen + 1


def _sign(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each text and band, packed by a bucket of the band's hash."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS)
        for batch in slices(batches, "text", 16_000_000):
            texts = dict(zip(batch.column("text_key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()))
            rows = np.zeros((len(texts), BANDS), _MEETING)
            for row, (key, text) in zip(rows, texts.items()):
                low = min_hashes(shingles_of(text))
                banded = low[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                row["band"] = mixed((mixed(banded + np.uint64(1)) * weights).sum(axis=1))
                row["text_key"] = key
                row["values"] = low[BANDS * BAND_ROWS :].astype(np.uint8)
            rows = rows.ravel()
            bucket = (rows["band"] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rows, bucket = rows[order], bucket[order]
            starts = np.flatnonzero(changes(bucket))
            packed = [part.tobytes() for part in np.split(rows, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(packed, pa.binary())], ["bucket", "meetings"])

    return sign


def _labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the least node that the pairs (a, b) connect it to."""
    labels = np.arange(count)
    while len(a):
        low = np.minimum(labels[a], labels[b])
        if (low == labels[a]).all() and (low == labels[b]).all():
            break
        for side in (labels[a], labels[b], a, b):
            np.minimum.at(labels, side, low)
        labels = labels[labels]
    return labels


def _meet(threshold: float, tolerance: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts that meet in a band and may be alike, as (text, group), a group being named after one of its texts."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(data, _MEETING) for batch in batches for data in batch.column("meetings").to_pylist()]
        if not held:
            return
        rows = np.concatenate(held)
        held.clear()
        rows = rows[np.lexsort((rows["text_key"], rows["band"]))]
        rows = rows[changes(rows["band"]) | changes(rows["text_key"])]
        starts = np.flatnonzero(changes(rows["band"]))
        sizes = np.diff(np.append(starts, len(rows)))
        shared = np.repeat(sizes > 1, sizes)
        rows = rows[shared]
        sizes = sizes[sizes > 1]
        run = np.repeat(np.arange(len(sizes)), sizes)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        many = sizes[run] > MOST_COMPARED if len(rows) else np.zeros(0, bool)
        left, right = [np.flatnonzero(many)], [first[many]]
        values, half = rows["values"], CARRIED // 2
        live = np.flatnonzero(~many)
        for step in range(1, MOST_COMPARED):
            live = live[live + step < len(rows)]
            live = live[run[live] == run[live + step]]
            if not len(live):
                break
            for start in range(0, len(live), 200_000):
                a = live[start : start + 200_000]
                for part in (slice(0, half), slice(0, CARRIED)):
                    equal = (values[a, part] == values[a + step, part]).sum(axis=1)
                    a = a[equal >= least_matches(part.stop, threshold, tolerance)]
                left.append(a)
                right.append(a + step)
        labels = _labels(len(rows), np.concatenate(left), np.concatenate(right))
        grouped = np.bincount(labels, minlength=len(rows))[labels] > 1
        edges = np.unique(np.column_stack([rows["text_key"][grouped], rows["text_key"][labels[grouped]]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["text_key", "near"])

    return meet


def _bits(shingles: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each text, over the shingles that more than one text has."""
    every = np.concatenate(shingles)
    owner = np.repeat(np.arange(len(shingles)), [*map(len, shingles)])
    _, column, found = np.unique(every, return_inverse=True, return_counts=True)
    common = found > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    column, owner = number[column[keep]], owner[keep]
    out = np.zeros((len(shingles), int(common.sum()) // 64 + 1), np.uint64)
    np.add.at(out, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    return out


def links_between(texts: list[bytes], block: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts with a similarity of ``threshold`` or more.

    With two different numbers in ``block``, only pairs across them count.
    """
    shingles = [shingles_of(t) for t in texts]
    sizes = np.array([*map(len, shingles)])
    values = np.array([min_hashes(s) for s in shingles])
    bits = _bits(shingles)
    across = block.min() != block.max()
    left, right = [], []
    for a in range(len(texts) - 1):
        others = np.arange(a + 1, len(texts))
        if across:
            others = others[block[others] != block[a]]
        for seen in (16, 48, 112):
            equal = (values[others, :seen] == values[a, :seen]).sum(axis=1)
            others = others[equal >= least_matches(seen, threshold, tolerance)]
        both = np.bitwise_count(bits[others] & bits[a]).sum(axis=1, dtype=np.int64)
        others = others[both >= threshold * (sizes[others] + sizes[a] - both) - 1e-9]
        left.append(np.full(len(others), a))
        right.append(others)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _verify(threshold: float, tolerance: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links per text, and the least text it is linked to within its part, from rows sorted by part."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("candidates", "low", "high", "block", "text_key", "text")
        rows = (row for batch in slices(batches, "text") for row in zip(*(batch.column(n).to_pylist() for n in names)))
        for _, part in groupby(rows, key=lambda row: row[:3]):
            texts = {key: (block, text.encode()) for *_, block, key, text in part}
            keys = np.array([*texts], np.int64)
            block = np.array([b for b, _ in texts.values()])
            a, b = links_between([t for _, t in texts.values()], block, threshold, tolerance)
            links = np.bincount(np.concatenate([a, b]), minlength=len(keys))
            linked = links > 0
            columns = [keys[linked], keys[_labels(len(keys), a, b)][linked], links[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "near", "links"])

    return verify


def _text_key() -> Column:
    """What copies of a text have in common; null for texts without a word."""
    return F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text"))


def _text_classes(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Of each text with a word: its least ``doc_id``, what its class has in common (``linked``), and the class's counts."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    meetings = worded.select("text_key", "text").mapInArrow(_sign(4 * partitions), "bucket int, meetings binary")
    # Stored, as the search for groups reads the pairs twice.
    met = stored(meetings.repartition("bucket").mapInArrow(_meet(threshold, tolerance), "text_key long, near long"), "near-meetings")
    candidates = stored(connected_labels(met, "text_key", "near"), "near-candidates")
    copies = stored(worded.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")), "text-copies")

    blocks = candidates.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        candidates.join(blocks, "label")
        .join(copies.select("text_key", "first_id"), "text_key")
        .withColumn("block", F.pmod(F.hash("text_key"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    same_text = F.col("w.text_key").eqNullSafe(F.col("m.text_key")) & F.col("w.doc_id").eqNullSafe(F.col("m.first_id"))
    parts = (
        worded.alias("w")
        .join(members.alias("m"), same_text)
        .select(
            F.col("label").alias("candidates"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "w.text_key", "text",
        )
        .repartition("candidates", "low", "high")
        .sortWithinPartitions("candidates", "low", "high")
    )
    links = stored(parts.mapInArrow(_verify(threshold, tolerance), "text_key long, near long, links long"), "near-links")

    groups = connected_labels(links, "text_key", "near").withColumnRenamed("label", "linked")
    counts = links.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    texts = copies.join(groups, "text_key", "left").join(counts, "text_key", "left").withColumn("linked", F.coalesce("linked", "text_key"))
    least = texts.groupBy("linked").agg(F.min("first_id").alias("class_id"))
    columns = ("text_key", "first_id", "linked", "class_id", "n_links", "n_copies")
    return stored(texts.join(least, "linked").select(*columns), "near-classes")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-7) -> DataFrame:
    """``doc_id``, its class and its links, one row per row of ``docs``.

    ``class_id`` is the least ``doc_id`` that a chain of copies and links leads
    to.  ``n_links`` counts the other texts with a similarity of ``threshold``
    or more (copies of one text count once), ``n_copies`` the rows that hold
    the same text, this one included.

    Words end at ASCII white space; texts under five words are one shingle.
    Null texts and texts without a word are alone in their class.  A null
    ``doc_id`` names no class: a class of such rows only has a null
    ``class_id``.  Rows with the same id are judged by their own texts.
    """
    classes = _text_classes(docs, threshold, tolerance)
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"))
    return every.join(classes, "text_key", "left").select(
        "doc_id",
        F.when(F.col("n_copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: that with the smallest ``doc_id``.

    A null ``doc_id`` comes after all others.  Of texts with the same id, that
    with the least hash stays, and of copies with the same id, the row with the
    least values.  Texts without a word stay.
    """
    chosen = (
        _text_classes(docs, threshold, 1e-7)
        .groupBy("linked")
        .agg(F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", "text_key")).alias("one"))
        .select(F.col("one.text_key").alias("chosen_key"), F.col("one.first_id").alias("chosen_id"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), _text_key().alias("key"), F.col("doc_id").cast("long").alias("id"))
    is_chosen = (F.col("key") == F.col("chosen_key")) & F.col("id").eqNullSafe(F.col("chosen_id"))
    kept = rows.join(chosen, is_chosen, "left").where("key is null or chosen_key is not null").select("row", "key", "id")
    copies = rows.where("key is not null").groupBy("key", "id").count().where("count > 1")
    tied = stored(copies.select(F.col("key").alias("tied_key"), F.col("id").alias("tied_id")), "tied-copies")
    if not tied.isEmpty():
        is_tied = (F.col("key") == F.col("tied_key")) & F.col("id").eqNullSafe(F.col("tied_id"))
        least = kept.join(tied, is_tied, "left_semi").groupBy("key", "id").agg(F.min("row").alias("row"))
        kept = kept.join(tied, is_tied, "left_anti").unionByName(least)
    return kept.select("row.*")
