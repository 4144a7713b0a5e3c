"""Exact search for the highest inner products, with cover trees over queries and data.

Vectors are dealt into blocks by their nearest landmark, so that a block holds
neighbours.  Each block gets a cover tree: a node holds its vectors within a
radius of its centre, and its children do so at half the radius or less.
Queries are vectors of the same table and get a tree of their own in each block.

No product between two nodes exceeds that of their centres plus what their radii
allow.  The search walks both trees together and leaves out each pair of nodes
that can't reach the worst k-th score of its queries.  First every block answers
its own queries; then each group of queries meets those of the other blocks that
may hold something as good.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.stored import stored

#: Vectors of one block, and of a node that is always searched whole.
BLOCK, LEAF = 4096, 256
#: Vectors to which the others are compared to find their neighbourhood, chosen from a sample of bounded size.
LANDMARKS, SAMPLE = 64, 2048
NONE = np.iinfo(np.int64).min

_BLOCKS = "block long, dims int, centre array<double>, radius double, data binary, query_centre array<double>, query_radius double, worst double, queries binary"
_FOUND = "query_block long, query_row long, query_id long, vec_id long, score long"


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list[Node]


@dataclass
class Vectors:
    """Vectors in the order of their tree's leaves, with their places in the block."""

    points: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    root: Node


def _away(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def _balls(points: np.ndarray, centre: np.ndarray, radius: float) -> list[np.ndarray]:
    """Rows of ``points`` in balls around the centre and further vectors; none if the balls would hold few each."""
    left, out = np.arange(len(points)), []
    while len(left):
        if len(out) > len(points) // 32:
            return []
        near = _away(points[left], centre) <= radius
        if near.any():
            out.append(left[near])
            left = left[~near]
        if len(left):
            centre = points[left[0]]
    return out


def cover_tree(points: np.ndarray, ids: np.ndarray, places: np.ndarray) -> Vectors:
    """A tree over at least one vector."""
    exact, order = points.astype(float), []

    def grow(members: np.ndarray, start: int) -> Node:
        centre = exact[members[0]]
        radius = float(_away(exact[members], centre).max())
        balls = _balls(exact[members], centre, radius / 2) if len(members) > LEAF and radius else []
        node = Node(centre, radius, start, start + len(members), [])
        for ball in balls:
            node.children.append(grow(members[ball], start))
            start += len(ball)
        if not balls:
            order.append(members)
        return node

    root = grow(np.arange(len(points)), 0)
    rows = np.concatenate(order)
    return Vectors(points[rows], ids[rows], places[rows], root)


class Search:
    """The ``k`` best of some vectors for each query, at a score of at least its ``floor``."""

    def __init__(self, queries: Vectors, k: int, floor: np.ndarray):
        self.queries, self.k, self.floor = queries, k, floor
        self.scores = np.full((len(queries.ids), k), NONE)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The score that a vector must reach, by query."""
        return np.maximum(self.floor, self.scores[:, -1])

    def run(self, data: Vectors, own: bool) -> None:
        """Search ``data``; ``own``: it is the queries' own block, where no query finds itself."""
        reach = float(np.abs(self.queries.points.astype(float)).max(initial=0)) * float(np.abs(data.points.astype(float)).max(initial=0))
        # Doubles are exact up to 2**53; beyond that Python's integers are.
        kind = float if reach * data.points.shape[1] < 2**53 else object
        queries, points = self.queries.points.astype(kind), data.points.astype(kind).T
        place_of = np.full(int(data.places.max()) + 1, -1)
        place_of[data.places] = np.arange(len(data.places))
        itself = place_of[self.queries.places] if own else np.full(len(queries), -1)
        open_ = [(self.queries.root, data.root)]
        while open_:
            q, d = open_.pop()
            if highest_product(q, d) < self.least()[q.start : q.end].min():
                continue
            if not q.children and not d.children:
                scores = (queries[q.start : q.end] @ points[:, d.start : d.end]).astype(np.int64)
                at = itself[q.start : q.end]
                inside = np.flatnonzero((at >= d.start) & (at < d.end))
                scores[inside, at[inside] - d.start] = NONE
                self.add(q, scores, data.ids[d.start : d.end])
            elif d.children and (d.radius >= q.radius or not q.children):
                open_ += sorted(((q, child) for child in d.children), key=lambda pair: highest_product(*pair))
            else:
                open_ += [(child, d) for child in q.children]

    def add(self, q: Node, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.least()[q.start : q.end]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > NONE))
        count = q.end - q.start
        rows = np.concatenate([np.repeat(np.arange(count), self.k), row])
        every = np.concatenate([self.scores[q.start : q.end].ravel(), scores[row, column]])
        names = np.concatenate([self.ids[q.start : q.end].ravel(), ids[column]])
        order = np.lexsort((names, ~every, rows))
        first = np.searchsorted(rows[order], np.arange(count))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[q.start : q.end], self.ids[q.start : q.end] = every[best], names[best]


def highest_product(q: Node, d: Node) -> float:
    """No inner product between vectors of the two nodes is above this."""
    long_q, long_d = np.linalg.norm(q.centre), np.linalg.norm(d.centre)
    room = q.radius * long_d + d.radius * long_q + q.radius * d.radius
    return float(q.centre @ d.centre + room + 1e-9 * (room + long_q * long_d) + 1e-3)


def _smallest_type(points: np.ndarray) -> np.ndarray:
    most = int(max(-points.min(initial=0), points.max(initial=0)))
    return points.astype(np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64)


def _landmarks(vectors: DataFrame) -> np.ndarray:
    """Vectors far from each other, out of a sample by hash; all of one length."""
    sample = [row.vector for row in vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).select("vector").collect()]
    if not sample:
        return np.zeros((0, 0))
    points = np.array([v for v in sample if len(v) == len(sample[0])], float)
    chosen, away = [0], _away(points, points[0])
    while len(chosen) < LANDMARKS and away.max() > 0:
        chosen.append(int(np.argmax(away)))
        away = np.minimum(away, _away(points, points[chosen[-1]]))
    return points[chosen]


def _with_neighbourhood(vectors: DataFrame) -> DataFrame:
    """Add the number of the nearest landmark."""
    landmarks = _landmarks(vectors)
    lengths = (landmarks**2).sum(axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            near = np.zeros(len(sizes), np.int32)
            fit = np.flatnonzero(sizes == landmarks.shape[1])
            if len(fit) and landmarks.shape[1]:
                points = vectors.take(pa.array(fit)).flatten().to_numpy().reshape(len(fit), -1).astype(float)
                near[fit] = np.argmin(lengths - 2 * points @ landmarks.T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "near"])

    return vectors.mapInArrow(nearest, "vec_id long, vector array<long>, is_query boolean, near int")


def _build(k: int):
    """A row for each block, with its trees and the best that its queries find in it."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([*batches], pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64())), ("is_query", pa.bool_())]))
        table = table.combine_chunks()
        if not table.num_rows:
            return
        sizes = pa.compute.list_value_length(table["vector"]).to_numpy()
        number = TaskContext.get().partitionId() << 32
        for dims in np.unique(sizes):
            members = np.flatnonzero(sizes == dims)
            for rows in np.array_split(members, -(-len(members) // BLOCK)):
                part = table.take(pa.array(rows))
                points = _smallest_type(part["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), dims))
                ids, asks = part["vec_id"].to_numpy(), np.flatnonzero(part["is_query"].to_numpy())
                data = cover_tree(points, ids, np.arange(len(ids)))
                out = {"block": number, "dims": int(dims), "centre": data.root.centre, "radius": data.root.radius, "data": pickle.dumps(data)}
                if len(asks):
                    queries = cover_tree(points[asks], ids[asks], asks)
                    search = Search(queries, k, np.full(len(asks), NONE))
                    search.run(data, own=True)
                    out |= {"query_centre": queries.root.centre, "query_radius": queries.root.radius}
                    out |= {"worst": float(search.least().min()), "queries": pickle.dumps(search)}
                number += 1
                yield pa.RecordBatch.from_pylist([out], _schema)

    _schema = pa.schema([
        ("block", pa.int64()), ("dims", pa.int32()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()), ("data", pa.binary()),
        ("query_centre", pa.list_(pa.float64())), ("query_radius", pa.float64()), ("worst", pa.float64()), ("queries", pa.binary()),
    ])
    return build


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What groups of queries find in blocks, at their scores so far or above."""
    for batch in batches:
        for at in range(batch.num_rows):
            query_block, block, queries, data = (batch.column(c)[at].as_py() for c in ("query_block", "block", "queries", "data"))
            search: Search = pickle.loads(queries)
            if query_block != block:
                search = Search(search.queries, search.k, search.least())
                search.run(pickle.loads(data), own=False)
            row, column = np.nonzero(search.scores > NONE)
            columns = [np.full(len(row), query_block), search.queries.places[row], search.queries.ids[row], search.ids[row, column], search.scores[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [field.split(" ")[0] for field in _FOUND.split(", ")])


def highest_products(vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` highest inner products of each query.

    ``vectors`` holds ``vec_id``, ``vector`` (whole numbers) and ``is_query``.
    Every row but the query itself is a candidate if its vector is as long; ties
    go to the smaller ``vec_id``.  Rows with a null id or vector take no part.
    Repeated rows are candidates, and queries, of their own.  Products past 64
    bits fail.  An empty table gives an empty result.
    """
    known = vectors.where("vec_id is not null and vector is not null").selectExpr("cast(vec_id as long) vec_id", "vector", "coalesce(is_query, false) is_query")
    placed = stored(_with_neighbourhood(known), "placed-vectors")
    dealt = placed.repartitionByRange(max(1, -(-placed.count() // BLOCK)), "near", F.xxhash64("vec_id", "vector"), F.rand(1))
    blocks = stored(dealt.select("vec_id", "vector", "is_query").mapInArrow(_build(k), _BLOCKS), "vector-blocks")

    groups = blocks.where("queries is not null").selectExpr("block as query_block", "dims as query_dims", "query_centre", "query_radius", "worst")
    product = "aggregate(zip_with(query_centre, centre, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    length = "sqrt(aggregate({}, 0D, (s, x) -> s + x * x))"
    long_q, long_d = length.format("query_centre"), length.format("centre")
    highest = f"{product} + query_radius * {long_d} + (radius + 1e-6) * ({long_q} + query_radius) + 1e-6 * {long_q} * {long_d} + 1"
    # Not an equality of two columns, for which Spark would bring all blocks of one length together.
    alike = "least(query_dims, dims) = greatest(query_dims, dims)"
    pairs = groups.join(blocks.select("block", "dims", "centre", "radius"), F.expr(f"{alike} and (query_block = block or {highest} >= worst)"))
    pairs = stored(pairs.select("query_block", "block"), "block-pairs")

    met = pairs.join(blocks.selectExpr("block as query_block", "queries"), "query_block").join(blocks.select("block", "data"), "block")
    found = met.select("query_block", "block", "queries", "data").mapInArrow(_meet, _FOUND)
    best = Window.partitionBy("query_block", "query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
