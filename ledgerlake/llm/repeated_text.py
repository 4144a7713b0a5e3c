"""Exact repeated passages: every byte covered by a string of ``size`` bytes that also starts earlier.

Sorting all suffixes of a corpus would move many times its size.  So suffixes
are sorted by induction from a sample that depends on content alone:

1. *Sample.*  Each string of ``size`` bytes is represented by the smallest hash
   among its ``SEED``-byte pieces.  Equal strings have their seed at the same
   place, so only one position in about thirty travels, with a hash of the
   whole stretch that it represents.
2. *Equal stretches.*  All but the first stretch with the same content are
   repeats.  Only seeds with differing stretches around them, which lie at the
   ends of repeated passages, need their text looked at.
3. *Induced sorting.*  Those suffixes are sorted from the seed onward by
   Spark's external sort, whose queues live on disk, and carry their common
   prefix with the one before.  The order of the suffixes that start one byte
   earlier follows from that byte and the order just found, and so do their
   common prefixes, step by step down to the earliest start.  Neighbours that
   agree in ``size`` bytes are repeats of the first of them.
4. *Common seeds.*  A passage that very many documents share has as many
   suffixes at one seed.  Above a fixed number they are first split by more of the
   text around the seed, round by round, until the groups are small or all equal.

Equality of stretches is judged by two 64-bit hashes; a task holds one partition of the other seeds at a time, and nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.hashing import byte_sums, changes, inverse_powers, mixed
from ledgerlake.llm.stored import slices, stored

SEED = 32
#: Rows of one seed that are sorted in memory; seeds with more are common.
SORTED = 1000
#: Rows that a task gathers before it looks for common seeds among them.
GATHERED = 1 << 21

#: A seed at ``at`` represents the strings that start ``most`` to ``least`` bytes before it.
_SEEDS = np.dtype([
    ("seed", "<u8"), ("stretch", "<u8"), ("doc", "<i8"), ("text_key", "<i8"), ("at", "<i4"), ("most", "u1"), ("least", "u1"),
])
_PLACES = ("doc", "text_key", "at", "most", "least")


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def seeds_of(text: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Of the seeds of one text (bytes): hash, hash of the stretch, ``at``, ``most`` and ``least``."""
    n = len(text)
    sums, back = byte_sums(text), inverse_powers(n)
    pieces = mixed((sums[SEED:] - sums[:-SEED]) * back[: n - SEED + 1])
    # The low half holds the place, so that the last of equal pieces is taken.
    half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    keys = (pieces & ~low) | (low - np.arange(len(pieces), dtype=np.uint64))
    chosen = (low - (_lowest(keys, size - SEED + 1) & low)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    content = (sums[last + size] - sums[first]) * back[first]
    stretch = mixed(content + ((at - first).astype(np.uint64) << half) + (at - last).astype(np.uint64))
    return pieces[at], stretch, at, at - first, at - last


def _later(new: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows that start later than the first row of their group; ``new`` marks the first rows."""
    if not len(new):
        return new
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[first]) | (at != at[first])


def _pack(rows: np.ndarray) -> bytes:
    """Column after column, which compresses better than row after row."""
    return b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in _SEEDS.names)


def _unpack(data: bytes) -> np.ndarray:
    rows = np.empty(len(data) // _SEEDS.itemsize, _SEEDS)
    at = 0
    for name in _SEEDS.names:
        kind = _SEEDS[name]
        rows[name] = np.frombuffer(data, kind, len(rows), at)
        at += kind.itemsize * len(rows)
    return rows


def _sample(size: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Seeds of all texts, packed by a bucket of their hash.

    Repeats that a block of texts can tell by itself are sent along as settled
    (``repeats``) and spread evenly, so that a passage found everywhere arrives
    once from each block.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", 16_000_000)):
            batch = batch.sort_by("doc")
            found = []
            columns = (batch.column("doc"), batch.column("text_key"), batch.column("text").cast(pa.binary()))
            for doc, key, text in zip(*(c.to_pylist() for c in columns)):
                if len(text) < size:
                    continue
                parts = seeds_of(np.frombuffer(text, np.uint8), size)
                rows = np.empty(len(parts[0]), _SEEDS)
                rows["doc"], rows["text_key"] = doc, key
                for name, part in zip(("seed", "stretch", "at", "most", "least"), parts):
                    rows[name] = part
                found.append(rows)
            if not found:
                continue
            rows = np.concatenate(found)
            both = rows["seed"] ^ mixed(rows["stretch"])
            order = np.argsort(both, kind="stable")
            rows, new = rows[order], changes(both[order])
            settled = _later(new, rows["doc"], rows["at"])
            rows, repeats = rows[~settled], rows[settled]
            bucket = (rows["seed"] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rows, bucket = rows[order], bucket[order]
            starts = np.flatnonzero(changes(bucket))
            packed = [_pack(part) for part in np.split(rows, starts[1:])]
            known = [_pack(repeats[k :: len(starts)]) for k in range(len(starts))]
            arrays = [pa.array(bucket[starts], pa.int32()), pa.array(packed, pa.binary()), pa.array(known, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "seeds", "repeats"])

    return sample


def _settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose seed has no other row; the other rows, by seed and stretch; which of these repeat a whole stretch."""
    order = np.argsort(rows["seed"], kind="stable")
    new = changes(rows["seed"][order])
    alone = new & np.append(new[1:], True)
    single, rows = rows[order[alone]], rows[order[~alone]]
    rows = rows[np.lexsort((rows["at"], rows["doc"], rows["stretch"], rows["seed"]))]
    new_stretch = changes(rows["seed"]) | changes(rows["stretch"])
    return single, rows, _later(new_stretch, rows["doc"], rows["at"])


def _per_seed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the sum of ``values`` over the rows of its seed; ``rows`` are sorted by seed."""
    starts = np.flatnonzero(changes(rows["seed"])) if len(rows) else np.zeros(0, np.int64)
    return np.repeat(np.add.reduceat(values.astype(np.int64), starts), np.diff(np.append(starts, len(rows)))) if len(rows) else starts


def _compare_stretches(most_rows: int, gathered: int = GATHERED) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeats of whole stretches (``seed`` null), and the seeds whose text must be looked at.

    Seeds with more than ``most_rows`` rows are ``common``; their rows are
    passed on as they come.
    """

    def told(rows: np.ndarray, settled: bool = False, common: bool = False) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(rows), 100_000):
            part = rows[start : start + 100_000]
            seeds = pa.nulls(len(part), pa.int64()) if settled else pa.array(part["seed"].view(np.int64))
            columns = [pa.array(part[name].astype(np.int64)) for name in _PLACES]
            arrays = [seeds, *columns, pa.array(np.full(len(part), common))]
            yield pa.RecordBatch.from_arrays(arrays, ["seed", *_PLACES, "common"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        count, limit = 0, gathered
        common = np.zeros(0, np.uint64)
        for batch in batches:
            for data in batch.column("repeats").to_pylist():
                yield from told(_unpack(data), settled=True)
            for data in batch.column("seeds").to_pylist():
                rows = _unpack(data)
                if len(common):
                    known = np.isin(rows["seed"], common)
                    yield from told(rows[known], common=True)
                    rows = rows[~known]
                held.append(rows)
                count += len(rows)
                if count >= limit:
                    single, rows, settled = _settle(np.concatenate(held))
                    yield from told(rows[settled], settled=True)
                    rows = rows[~settled]
                    many = _per_seed(rows, np.ones(len(rows))) > most_rows
                    yield from told(rows[many], common=True)
                    common = np.union1d(common, rows["seed"][many])
                    held = [single, rows[~many]]
                    count = sum(map(len, held))
                    limit = max(gathered, 2 * count)
        if not held:
            return
        _, rows, settled = _settle(np.concatenate(held))
        held.clear()
        yield from told(rows[settled], settled=True)
        differing = _per_seed(rows, changes(rows["seed"]) | changes(rows["stretch"])) > 1
        rows = rows[~settled & differing]
        many = _per_seed(rows, np.ones(len(rows))) > most_rows
        yield from told(rows[many], common=True)
        yield from told(rows[~many])

    return compare


def _texts_at_seeds(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each seed to look at: the bytes from it onward, and those in front of it, nearest first."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out: list[list] = [[] for _ in range(9)]
            columns = (batch.column("doc"), batch.column("text_key"), batch.column("text").cast(pa.binary()), batch.column("places"))
            for doc, key, text, places in zip(*(c.to_pylist() for c in columns)):
                for place in places:
                    at, most, least = place["at"], place["most"], place["least"]
                    after, before = text[at : at + size - least], text[at - most : at][::-1]
                    for column, value in zip(out, (place["seed"], doc, key, at, most, least, place["common"], after, before)):
                        column.append(value)
            kinds = [pa.int64()] * 6 + [pa.bool_()] + [pa.binary()] * 2
            arrays = [pa.array(values, kind) for values, kind in zip(out, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["seed", *_PLACES, "common", "after", "before"])

    return cut


def _common_prefix(a: bytes, b: bytes) -> int:
    most = min(len(a), len(b))
    differ = int.from_bytes(a[:most], "big") ^ int.from_bytes(b[:most], "big")
    return most - (differ.bit_length() + 7) // 8


def induced_repeats(
    after: list[bytes], before: list[bytes], doc: np.ndarray, at: np.ndarray, least: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``size`` bytes that also start earlier, as (row, bytes before the row's seed).

    ``after`` is sorted: it ranks the suffixes that start at the seeds.  Each
    step ranks those that start one byte earlier, by that byte and the rank
    found before, and derives what neighbours have in common likewise.
    """
    rows = np.arange(len(after))
    # common[i]: bytes that the suffix of rank i shares with that of rank i - 1
    common = np.array([0, *map(_common_prefix, after, after[1:])], np.int64)
    reach = np.array([*map(len, before)], np.int64)
    furthest = int(reach.max(initial=0))
    bytes_before = np.frombuffer(b"".join(b.ljust(furthest, b"\0") for b in before), np.uint8).reshape(len(after), furthest).T.copy()
    found = [(np.zeros(0, np.int64),) * 2]
    for distance in range(furthest + 1):
        if distance:
            rank = np.flatnonzero(reach[rows] >= distance)
            byte = bytes_before[distance - 1][rows[rank]]
            order = np.argsort(byte, kind="stable")
            rank, byte = rank[order], byte[order]
            shared = np.zeros(len(rank), np.int64)
            pairs = np.flatnonzero(~changes(byte))
            if len(pairs):
                spans = np.column_stack([rank[pairs - 1] + 1, rank[pairs] + 1]).ravel()
                shared[pairs] = np.minimum.reduceat(np.append(common, 0), spans)[::2] + 1
            rows, common = rows[rank], shared
        group = np.cumsum(common < size)
        alike = (common >= size) | np.append(common[1:] >= size, False)
        live = np.flatnonzero(alike & (least[rows] <= distance))
        order = live[np.lexsort((at[rows[live]] - distance, doc[rows[live]], group[live]))]
        later = order[_later(changes(group[order]), doc[rows[order]], at[rows[order]])]
        found.append((rows[later], np.full(len(later), distance)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _induce(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated ranges of bytes, from rows sorted by seed and ``after``."""

    def repeats(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        doc, key, at, least = (table.column(name).to_numpy() for name in ("doc", "text_key", "at", "least"))
        rows, distance = induced_repeats(table.column("after").to_pylist(), table.column("before").to_pylist(), doc, at, least, size)
        order = np.lexsort((-distance, rows))
        rows, start = rows[order], (at[rows] - distance)[order]
        new = changes(rows) | changes(start - np.arange(len(start)))  # neighbouring starts make one range
        last = np.append(np.flatnonzero(new)[1:], len(rows)) - 1 if len(rows) else np.zeros(0, np.int64)
        columns = [doc[rows[new]], key[rows[new]], start[new], start[last] + size]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "text_key", "start", "end"])

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The rows of all seeds but the last one are complete.
            seeds = batch.column("seed").to_numpy()
            start = int(np.flatnonzero(changes(seeds))[-1])
            if held and (start or held[-1].column("seed")[0].as_py() != seeds[0]):
                yield repeats([*held, batch.slice(0, start)])
                held = []
            elif start:
                yield repeats([batch.slice(0, start)])
            held.append(batch.slice(start))
        if held:
            yield repeats(held)

    return induce


def _split_common_seeds(rows: DataFrame, size: int, most_rows: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Repeated ranges at common seeds, and suffixes of smaller groups that are left to sort.

    Each round halves the strings that a row represents, by how far they start
    before the seed.  All strings of a half share more text around the seed, and
    only rows that agree in it stay together.  Within such a group all but the
    first of equal stretches are repeats, so one row of each goes on, as long as
    there are others.  A row becomes two at most, and no task holds a group.
    """
    repeats, left = [], []
    rows = rows.withColumn("nearest", F.lit(0))
    width = 1 << (size - SEED).bit_length()
    while width > 1 and not rows.isEmpty():
        width //= 2
        half = rows.withColumn("nearest", F.explode(F.array("nearest", F.col("nearest") + width)))
        half = half.withColumn("furthest", F.least(F.col("nearest") + (width - 1), F.lit(size - SEED))).where("least <= furthest and most >= nearest")
        half = half.withColumns({"most": F.least("most", "furthest"), "least": F.greatest("least", "nearest")})
        half = half.withColumns({
            "seed": F.expr(f"xxhash64(seed, nearest, substring(before, 1, nearest), substring(after, 1, {size} - furthest))"),
            "before": F.expr("substring(before, 1, int(most))"),
            "after": F.expr(f"substring(after, 1, int({size} - least))"),
        }).drop("furthest")
        half = stored(half.withColumn("stretch", F.xxhash64("most", "least", "before", "after")), "split-seeds")
        firsts = stored(half.groupBy("seed", "stretch").agg(F.min(F.struct("doc", "at")).alias("first")), "first-stretches")
        # Both sides of the joins are stored, so that Spark can split what very many rows share.
        groups = stored(firsts.groupBy("seed").agg(F.count("*").alias("stretches")), "stretches")
        half = half.join(firsts, ["seed", "stretch"])
        later = F.expr("doc != first.doc or at != first.at")
        repeats.append(half.where(later).selectExpr("doc", "text_key", "at - most as start", f"at - least + {size} as end"))
        differing = half.where(~later).drop("stretch", "first").join(groups.where("stretches > 1"), "seed")
        left.append(differing.where(F.col("stretches") <= most_rows).drop("stretches", "nearest"))
        rows = stored(differing.where(F.col("stretches") > most_rows).drop("stretches"), "common-seeds")
    return repeats, left


def repeated_ranges(texts: DataFrame, size: int = 100, most_rows: int = SORTED) -> DataFrame:
    """``doc``, ``text_key`` and the ``ranges`` (start, end) of bytes to remove, for texts that repeat others.

    ``texts`` holds ``doc``, ``text_key`` and ``text``, none of them null.
    At most ``most_rows`` suffixes of one seed are sorted in memory; the result doesn't depend on it.
    """
    if not SEED < size <= SEED + 255:
        raise ValueError(f"size must lie between {SEED + 1} and {SEED + 255}")
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = ", ".join(f"{name} long" for name in _PLACES)
    seeds = texts.mapInArrow(_sample(size, 4 * partitions), "bucket int, seeds binary, repeats binary")
    compared = stored(seeds.repartition("bucket").mapInArrow(_compare_stretches(most_rows), f"seed long, {places}, common boolean"), "repeated-seeds")

    open_places = (
        compared.where("seed is not null")
        .groupBy("doc", "text_key")
        .agg(F.collect_set(F.struct("seed", "at", "most", "least", "common")).alias("places"))
    )
    cut = texts.join(open_places, ["doc", "text_key"]).mapInArrow(
        _texts_at_seeds(size), f"seed long, {places}, common boolean, after binary, before binary"
    )
    # Stored, as both kinds of seeds read them.
    suffixes = stored(cut, "seed-texts")
    repeats, left = _split_common_seeds(suffixes.where("common").drop("common"), size, most_rows)
    sorted_rows = reduce(DataFrame.unionByName, left, suffixes.where("not common").drop("common"))
    ordered = sorted_rows.repartition("seed").sortWithinPartitions("seed", "after")
    induced = ordered.mapInArrow(_induce(size), "doc long, text_key long, start long, end long")
    whole = compared.where("seed is null").selectExpr("doc", "text_key", "at - most as start", f"at - least + {size} as end")
    return reduce(DataFrame.unionAll, repeats, whole.unionAll(induced)).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _merged(ranges: list[dict]) -> list[tuple[int, int]]:
    """The ranges in order, those that meet or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, keep: list[str], size: int = 100, most_rows: int = SORTED) -> DataFrame:
    """``row`` (the columns ``keep``), ``n_bytes``, the ``removed`` ranges and the bytes that are ``left``.

    Of equal strings of ``size`` bytes in the UTF-8 texts, the one in the
    smallest ``doc_id`` stays, and there the first; each byte that any other
    covers goes.  Matches never cross documents.  A null text counts as empty;
    a null ``doc_id`` comes after all others.  Rows with the same id count as
    one place: they remove nothing from each other at equal positions.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.struct(*keep).alias("row"), row_id.alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    ranges = repeated_ranges(whole.select("doc", "text_key", "text"), size, most_rows)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([
        whole.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", span), T.StructField("left", T.BinaryType()),
    ])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, left = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                spans = _merged(found or [])
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
                left.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            arrays = [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "n_bytes", "removed", "left"])

    return whole.join(ranges, ["doc", "text_key"], "left").select("row", "text", "ranges").mapInArrow(remove, schema)


def remove_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, its other columns as they were.

    Characters that a cut splits go whole.  ``n_chars``, if there is one, is counted anew.
    """
    valid = F.regexp_replace(F.make_valid_utf8(F.col("left").cast("string")), "\ufffd", "")
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(valid)
    cleaned = without_repeats(docs, docs.columns, size).select("row", text.alias("text"))
    counted = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(counted.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
