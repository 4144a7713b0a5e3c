"""Collocations: phrases whose words occur together far more often than by chance.

1. *Routing.*  Every word starts a suffix: itself and the words after it, up to
   the longest phrase or the end of its piece of text.  It is sent to the bucket of
   its two leading words; the number of buckets grows with the corpus.
2. *Sorting.*  Within a bucket, multikey quicksort splits the suffixes three ways
   by one word: smaller, equal, greater.  The equal ones go on to their next word.
   How many are equal is how often the phrase read so far occurs, and whatever
   part holds too few suffixes for a frequent phrase is abandoned at once.
3. *Scoring.*  The frequent phrases are joined with their own parts.

A pair of leading words that very many suffixes share would overload its bucket.
A sample of the texts finds such pairs, and phrases that begin with them are
routed by all their words, each once per block of texts with its number.  The sample changes where
phrases are counted, never the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from zstandard import compress, decompress

from ledgerlake.llm.hashing import byte_sums, changes, inverse_powers, mixed
from ledgerlake.llm.stored import slices, stored

LONGEST = 5
#: Words whose suffixes share a bucket, on average.
BUCKET_WORDS = 1_000_000
#: Pairs with more than this part of the sampled words are routed by whole phrases; there can't be more of them.
HOT_PARTS = 400
SAMPLED_DOCS = 20_000
#: Words of about so many bytes are hashed at a time.
HASHED_BYTES = 1 << 18

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_ENDS = b".,;:!?\n\x0b\x0c\r"
_READ = bytes.maketrans(_ENDS + b"\t" + _UPPER, b"." * len(_ENDS) + b" " + _UPPER.lower())


def _word_keys(text: np.ndarray, start: np.ndarray, end: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """A hash of each word and the code of its language, the same wherever the word is read."""
    keys = np.zeros(len(start), np.uint64)
    edges = np.searchsorted(start, np.arange(0, len(text) + HASHED_BYTES, HASHED_BYTES))
    for first, last in zip(edges, edges[1:]):
        if first < last:
            zero = start[first]
            sums = byte_sums(text[zero : end[last - 1]])
            own = start[first:last] - zero
            keys[first:last] = (sums[end[first:last] - zero] - sums[own]) * inverse_powers(len(sums))[own]
    return mixed(keys) + lang


def _lang_code(lang: bytes) -> int:
    return int.from_bytes(blake2b(lang, digest_size=8).digest(), "little")


class _Suffixes:
    """The suffixes of a block of texts: ``words[d]`` numbers each one's word ``d`` (0: none).

    ``key`` holds the hash of each number's word.  The last numbers stand for all
    words of each language; their word is empty.
    """

    def __init__(self, langs: list[bytes], texts: list[bytes]):
        self.text = np.frombuffer(b".".join(texts).translate(_READ) + b".", np.uint8)
        stops = self.text == ord(".")
        edges = np.flatnonzero(np.diff((stops | (self.text == ord(" "))).view(np.int8), prepend=np.int8(1)))
        start, end = edges[::2], edges[1::2]
        piece = np.cumsum(stops, dtype=np.int32)[start]

        self.langs = sorted(set(langs))
        codes = np.array([_lang_code(lang) for lang in self.langs], np.uint64)
        text_langs = np.searchsorted(self.langs, langs)
        starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        lang = text_langs[np.searchsorted(starts, start, "right") - 1]
        keys, first, number = np.unique(_word_keys(self.text, start, end, codes[lang]), return_index=True, return_inverse=True)

        none, totals = np.zeros(1, np.int64), np.zeros(len(codes), np.int64)
        self.start, self.end = (np.concatenate([none, side[first], totals]) for side in (start, end))
        self.lang = np.concatenate([none, lang[first], np.arange(len(codes))]).astype(np.int32)
        self.key = np.concatenate([none.astype(np.uint64), keys, mixed(none.astype(np.uint64)) + codes])
        self.times = np.concatenate([none, np.bincount(number, minlength=len(keys)), np.bincount(lang, minlength=len(codes))])
        self.words = np.zeros((LONGEST, len(start)), np.int32)
        self.words[0] = number + 1
        for depth in range(1, min(LONGEST, len(start))):
            self.words[depth, :-depth] = self.words[0, depth:] * (piece[depth:] == piece[:-depth])

    def pairs(self) -> np.ndarray:
        """A hash of each suffix's two leading words."""
        return mixed(self.key[self.words[0]]) + self.key[self.words[1]]

    def names(self, numbers: np.ndarray) -> bytes:
        """The words of these numbers, each with a line end."""
        start, size = self.start[numbers], self.end[numbers] - self.start[numbers] + 1
        ends = np.cumsum(size)
        out = self.text[np.arange(size.sum()) + np.repeat(start - ends + size, size)]
        out[ends - 1] = ord("\n")
        return out.tobytes()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Suffixes]:
    for batch in slices(batches, "text", 2_000_000):
        yield _Suffixes(*(batch.column(name).cast(pa.binary()).to_pylist() for name in ("lang", "text")))


def _common_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with a large part of a block's words; null with the number of all words."""
    for suffixes in _texts(batches):
        size = suffixes.words.shape[1]
        pairs, counts = np.unique(suffixes.pairs()[suffixes.words[1] > 0].view(np.int64), return_counts=True)
        often = counts * HOT_PARTS > size
        arrays = [pa.array([*pairs[often].tolist(), None], pa.int64()), pa.array([*counts[often].tolist(), size], pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["pair", "times"])


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all 32-bit values, then the next ones: they compress better that way."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _route(buckets: int, hot: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Suffixes packed by bucket.  A row counts ``times`` for the phrases of ``least`` words up to all of its words."""
    hot_pairs = np.array(hot, np.int64).view(np.uint64)

    def parts(suffixes: _Suffixes) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        single = np.zeros((LONGEST, len(suffixes.key) - 1), np.int32)
        single[0] = np.arange(1, len(suffixes.key))
        yield single, 1, suffixes.times[1:]
        is_pair = suffixes.words[1] > 0
        is_hot = is_pair & np.isin(suffixes.pairs(), hot_pairs)
        ordinary = suffixes.words[:, is_pair & ~is_hot]
        yield ordinary, 2, np.ones(ordinary.shape[1], np.int64)
        for depth in range(2, LONGEST + 1) if is_hot.any() else ():
            phrases = suffixes.words[:depth, is_hot & (suffixes.words[depth - 1] > 0)]
            phrases, times = np.unique(phrases, axis=1, return_counts=True)
            yield np.pad(phrases, ((0, LONGEST - depth), (0, 0))), depth, times

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _texts(batches):
            local = np.zeros(len(suffixes.key), np.int32)
            rows = []
            for words, least, times in parts(suffixes):
                key = mixed(suffixes.key[words[0]]) + suffixes.key[words[1]]
                for depth in range(2, least):
                    key = mixed(key) + suffixes.key[words[depth]]
                bucket = (mixed(key) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                starts = np.flatnonzero(changes(bucket[order]))
                for own in np.split(order, starts[1:]) if len(order) else []:
                    part = words[:, own]
                    local[part] = 1
                    local[0] = 0
                    used = np.flatnonzero(local)
                    local[used] = np.arange(1, len(used) + 1)
                    packed = b"".join(_planes(local[column]) for column in part)
                    rows.append((int(bucket[own[0]]), suffixes.langs, compress(suffixes.names(used), 1), _planes(suffixes.lang[used]), compress(packed, 1), least, _planes(times[own])))
                    local[used] = 0
            types = [pa.int32(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            columns = [*zip(*rows)] or [()] * len(types)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "langs", "names", "name_langs", "words", "least", "times"])

    return route


def frequent_phrases(words: np.ndarray, least: np.ndarray, times: np.ndarray, often: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that occur ``often`` or more: a suffix that starts with each, its number of words, and its occurrences.

    ``words[d]`` numbers each suffix's word ``d`` (0: none), ``times`` says how
    often it occurs, and ``least`` from how many words on it counts.
    """
    # Where a word is too rare to go on with a frequent phrase, its suffixes end.
    length = np.zeros(len(times), np.int8)
    for depth, column in enumerate(words):
        common = np.bincount(column, times) >= often
        common[0] = False
        length[(length == depth) & common[column]] += 1
    parts = [(np.flatnonzero(length >= least), 0)]
    while parts:
        rows, depth = parts.pop()
        if len(rows) < often and times[rows].sum() < often:
            continue
        word = np.where(length[rows] > depth, words[depth][rows], 0)
        pivot = word[len(word) // 2]
        equal = word == pivot
        if not equal.all():
            smaller = word < pivot
            parts += [(rows[smaller], depth), (rows[~(smaller | equal)], depth)]
            rows = rows[equal]
        if pivot:
            depth += 1
            occurs = int(times[rows][least[rows] <= depth].sum())
            if occurs >= often:
                yield int(rows[0]), depth, occurs
            if depth < len(words):
                parts.append((rows, depth))


def _count(often: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The frequent phrases of each bucket, from rows sorted by bucket."""

    def counted(held: list[dict]) -> pa.RecordBatch:
        keys = []
        for row in held:
            text = np.frombuffer(decompress(row["names"]), np.uint8)
            end = np.flatnonzero(text == ord("\n"))
            lang = np.array([*map(_lang_code, row["langs"])], np.uint64)[_from_planes(row["name_langs"])]
            keys.append(_word_keys(text, np.append(0, end[:-1] + 1), end, lang))
        before = np.cumsum([0, *map(len, keys)])
        _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        number = number.astype(np.int32) + 1

        size = np.array([len(row["times"]) // 4 for row in held])
        ends = np.cumsum(size)
        words = np.zeros((LONGEST, ends[-1]), np.int32)
        times = np.concatenate([_from_planes(row["times"]) for row in held])
        for row, start, end, at, to in zip(held, ends - size, ends, before, before[1:]):
            own = np.append(np.int32(0), number[at:to])
            packed, part = decompress(row["words"]), 4 * (end - start)
            for depth, column in enumerate(words):
                column[start:end] = own[_from_planes(packed[depth * part : (depth + 1) * part])]
            del row["words"], row["times"]

        @cache
        def names(at: int) -> list[bytes]:
            return decompress(held[at]["names"]).split(b"\n")

        out = []
        for row, depth, occurs in frequent_phrases(words, np.repeat(np.array([row["least"] for row in held], np.int8), size), times, often):
            # Where each word of the phrase was first named: the packed row, and the place there.
            spots = first[words[:depth, row] - 1]
            owners = np.searchsorted(before, spots, "right") - 1
            phrase = b" ".join(names(own)[at] for own, at in zip(owners.tolist(), (spots - before[owners]).tolist()))
            own = held[owners[0]]
            lang = own["langs"][_from_planes(own["name_langs"])[spots[0] - before[owners[0]]]]
            out.append((lang, phrase, depth, occurs))
        held.clear()
        columns = [*zip(*out)] or [()] * 4
        text = [pa.array(column, pa.binary()).view(pa.string()) for column in columns[:2]]
        return pa.RecordBatch.from_arrays([*text, *(pa.array(column, pa.int64()) for column in columns[2:])], ["lang", "phrase", "words", "times"])

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if held and held[0]["bucket"] != row["bucket"]:
                    yield counted(held)
                held.append(row)
        if held:
            yield counted(held)

    return count_buckets


def phrase_counts(docs: DataFrame, often: int = 100) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` (1 to 5) and the ``times`` it occurs, for all that occur ``often``.

    The empty phrase has the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    part = min(1.0, SAMPLED_DOCS / max(1, texts.count()))
    sampled = texts.sample(part, 13).mapInArrow(_common_pairs, "pair long, times long")
    most = sampled.groupBy("pair").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "pair").limit(HOT_PARTS + 1).collect()
    total = max((r["times"] for r in most), default=0)
    hot = [r["pair"] for r in most if r["pair"] is not None and r["times"] * HOT_PARTS > total]

    buckets = 1 + int(total / part) // BUCKET_WORDS
    packed = "bucket int, langs array<binary>, names binary, name_langs binary, words binary, least int, times binary"
    routed = texts.mapInArrow(_route(buckets, hot), packed).repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
    return routed.mapInArrow(_count(often), "lang string, phrase string, words long, times long")


def collocations(docs: DataFrame, often: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language, by how much more often they occur than by chance.

    Letters A to Z count as small ones.  Phrases don't cross line ends or any of
    ``.,;:!?``; words end at spaces and tabs.  A phrase that occurs ``a`` times
    (``often`` at least) is cut in two where its parts, which occur ``l`` and ``r``
    times, explain it best: the lowest ``score``, 1000 * a * n / (l * r) rounded
    down, counts, with ``n`` the words of the language.  Phrases that occur only
    inside one longer phrase are left out.  Ranks go by score, then ``a``, then
    phrase.

    A null ``lang`` counts as ``und`` and a null text as empty.  Repeated rows
    count each time; an empty table gives an empty result.
    """
    counts = stored(phrase_counts(docs, often), "phrase-counts")
    whole = lambda name: F.col(name).cast("decimal(38, 0)")
    phrases = counts.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("word"), F.col("times").alias("a"))

    parts = counts.where("words > 0 and phrase != ''")
    first = parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    rest = parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("word") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(word, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(word, k + 1, size(word)), ' ')").alias("rest"),
    )
    score = F.expr("cast(1000 as decimal(4, 0))") * whole("a") * whole("n")
    scored = (
        cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
        .withColumns({"above": score, "below": whole("l") * whole("r")})
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )

    # Every shorter phrase inside a longer one: it starts at word i and has m words.
    inner = "flatten(transform(sequence(2, size(word) - 1), m -> transform(sequence(1, size(word) - m + 1), i -> array_join(slice(word, i, m), ' '))))"
    held = phrases.where("size(word) > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer"))
    inside = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
