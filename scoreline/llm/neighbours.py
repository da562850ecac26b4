"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under its leaf.
A query visits leaves best bin first: a priority queue holds the nodes seen so
far by distance, and the nearest is opened next. How many leaves queries visit is set by
calibration: exact neighbours of some queries are found by a full scan, and
visits widen until the wanted share of those neighbours lies in visited leaves.
A query whose leaves hold too few rows opens more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import materialize

BRANCHES = 16
BLOCK_ROWS = 1024


@dataclass
class Node:
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


class Tree:
    """k-means clusters, each split again until ``levels`` are reached or few points are left."""

    def __init__(self, points: np.ndarray, levels: int, seed: int = 1):
        self.leaves = 0
        self._random = np.random.default_rng(seed)
        self.root = self._split(points, levels)

    def _split(self, points: np.ndarray, levels: int) -> Node:
        if not levels or len(points) < 2 * BRANCHES:
            self.leaves += 1
            return Node(leaf=self.leaves - 1)
        centres = points[self._random.choice(len(points), BRANCHES, replace=False)]
        for _ in range(12):
            of = nearest(points, centres)
            centres = np.stack([points[of == k].mean(axis=0) if (of == k).any() else centres[k] for k in range(BRANCHES)])
        of = nearest(points, centres)
        return Node(centres, [self._split(points[of == k], levels - 1) for k in range(BRANCHES)])

    def file(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point."""
        out = np.empty(len(points), "i4")
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node.leaf >= 0:
                out[rows] = node.leaf
            elif len(rows):
                of = nearest(points[rows], node.centres)
                todo += [(child, rows[of == k]) for k, child in enumerate(node.children)]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        queue, n = [(0.0, 0, self.root)], 1
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                yield node.leaf
                continue
            for distance, child in zip(np.square(node.centres - query).sum(axis=1).tolist(), node.children, strict=True):
                heapq.heappush(queue, (distance, n, child))
                n += 1


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def closest(ids: np.ndarray, points: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest points to a query but its own row, ties to the smaller id, with their distances."""
    distance = np.sqrt(np.square(points - query).sum(axis=1))
    distance[ids == own] = np.inf
    if len(ids) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
    else:
        near = np.arange(len(ids))
    near = near[np.lexsort((ids[near], distance[near]))][:k]
    near = near[np.isfinite(distance[near])]
    return ids[near], distance[near]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of rows that can be compared.

    Left out are null ids, vectors that are null, empty, zero or hold a null or
    non-finite component, and those whose length isn't the most frequent one.
    """
    value = F.col("embedding").cast("array<double>")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), value.alias("embedding")).where(finite & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (usual["length"] if usual else 0))


def _top(rows: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


FOUND = "query_id long, vec_id long, score double"


def _found(parts: list[tuple[int, tuple[np.ndarray, np.ndarray]]]) -> pa.Table:
    ids = np.repeat([q for q, _ in parts], [len(f[0]) for _, f in parts]).astype("i8")
    near = np.concatenate([f[0] for _, f in parts] or [[]]).astype("i8")
    return pa.table({"query_id": ids, "vec_id": near, "score": np.concatenate([f[1] for _, f in parts] or [[]]).astype("f8")})


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Nearest neighbours of a few given queries by a scan of all vectors."""

    def scan(batches):
        for batch in batches:
            if len(batch):
                points, have = _matrix(batch["embedding"]), batch["vec_id"].to_numpy()
                yield from _found([(int(i), closest(have, points, i, q, k)) for i, q in zip(ids, queries, strict=True)]).to_batches()

    return _top(vectors.mapInArrow(scan, FOUND), k)


def search(vectors: DataFrame, every: int = 100, k: int = 10, recall: float = 0.97, tests: int = 100, leaf_rows: int = 400) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are
    all rows but the query's own. Ties go to the smaller ``vec_id``. See
    ``usable`` for rows that take no part. ``recall`` is reached on ``tests`` queries.
    """
    rows = materialize(usable(vectors))
    count = rows.count()
    levels = next(n for n in (0, 1, 2, 3) if n == 3 or count <= leaf_rows * BRANCHES**n)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(max(64, 16 * BRANCHES**levels)).toPandas()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(np.stack(sample["embedding"]), levels)

    def file(batches):
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaf", pa.array(tree.file(_matrix(batch["embedding"])), "int32"))

    filed = materialize(rows.mapInArrow(file, "vec_id long, embedding array<double>, leaf int"))
    is_query = F.pmod("vec_id", F.lit(every)) == 0

    trial = rows.where(is_query).orderBy(F.xxhash64("vec_id")).limit(tests).toPandas()
    visits = 1
    if len(trial) and tree.leaves > 1:
        ids, points = trial["vec_id"].to_numpy(), np.stack(trial["embedding"])
        truth = exact_neighbours(filed.select("vec_id", "embedding"), ids, points, k)
        leaf_of = truth.join(filed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()  # tests x k rows
        turn = {i: {leaf: n + 1 for n, leaf in enumerate(tree.visit(q))} for i, q in zip(ids.tolist(), points, strict=True)}
        needed = np.sort([turn[r.query_id][r.leaf] for r in leaf_of])
        visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1

    # Crowded leaves are dealt into blocks, so that no task gets one whole.
    sizes = np.zeros(tree.leaves, "i8")
    for r in filed.groupBy("leaf").count().collect():  # a row per leaf
        sizes[r["leaf"]] = r["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))
    of_leaf = F.array(*[F.lit(int(n)) for n in blocks])
    stored = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_leaf[F.col("leaf")]).cast("int"))

    def route(batches):
        for batch in batches:
            if not len(batch):
                continue
            for n, query in enumerate(_matrix(batch["embedding"])):
                leaves, held = [], 0
                for leaf in tree.visit(query):
                    if len(leaves) >= visits and held > k:  # k rows besides the query's own
                        break
                    leaves.append(leaf)
                    held += sizes[leaf]
                at = [(leaf, block) for leaf in leaves for block in range(blocks[leaf])]
                leaf, block = zip(*at, strict=True)
                one = batch.take(pa.array([n] * len(at)))
                yield pa.RecordBatch.from_arrays([one["vec_id"], one["embedding"], pa.array(leaf, "int32"), pa.array(block, "int32")], ["vec_id", "embedding", "leaf", "block"])

    def compare(have: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(have) or not len(asked):
            return _found([])
        ids, points = have["vec_id"].to_numpy(), _matrix(have["embedding"])
        return _found([(int(i), closest(ids, points, i, q, k)) for i, q in zip(asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), strict=True)])

    asked = rows.where(is_query).mapInArrow(route, "vec_id long, embedding array<double>, leaf int, block int")
    return _top(stored.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInArrow(compare, FOUND), k)
