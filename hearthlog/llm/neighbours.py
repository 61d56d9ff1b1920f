"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random direction.
A query walks all trees through one priority queue, always to the leaf whose
borders it crosses least, until it has seen its share of leaves. All vectors in
those leaves are candidates, and are ranked by their exact similarity.

The trees are fitted on a bounded sample; every vector is then indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on, and how many of them a leaf holds.
SAMPLE, LEAF = 20_000, 64
TREES = 4
#: Share of all leaves that a query sees, and how many at least. On vectors without
#: structure less than a sixth finds under nine in ten neighbours; clustered ones need a
#: twentieth. With four trees a query meets 0.72 times as many vectors as there are.
SHARE, MIN_LEAVES = 0.18, 24
#: Vectors and queries that are compared at once; fuller leaves are split.
BLOCK = 20_000


@dataclass
class Forest:
    """Directions by tree and level; thresholds by tree and node, the children of
    node n being 2n + 1 and 2n + 2."""

    directions: np.ndarray
    thresholds: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        found = np.zeros((len(vectors), len(self.directions)), np.int64)
        for tree, directions in enumerate(self.directions):
            node = np.zeros(len(vectors), np.int64)
            for direction in directions:
                node = 2 * node + 1 + (vectors @ direction > self.thresholds[tree][node])
            found[:, tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return found

    def search(self, vector: np.ndarray, count: int) -> list[int]:
        """The `count` leaves that a vector is nearest to: those on whose path the
        widest border to cross is narrowest."""
        places = self.directions @ vector
        queue = [(0.0, tree, 0, 0) for tree in range(len(places))]
        found: list[int] = []
        while queue and len(found) < count:
            crossed, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = places[tree, level] - self.thresholds[tree][node]
                near = 2 * node + 1 + int(margin > 0)
                heapq.heappush(queue, (max(crossed, abs(margin)), tree, level + 1, 4 * node + 3 - near))
                node, level = near, level + 1
            found.append(node - (2**self.depth - 1) + tree * 2**self.depth)
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, seed: int = 0) -> Forest:
    depth = max(0, int(np.log2(max(1, len(sample) / LEAF))))
    directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((trees, max(1, 2**depth - 1)))
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for direction in directions[tree]:
            places = sample @ direction
            for n in np.unique(node):
                thresholds[tree][n] = np.median(places[node == n])
            node = 2 * node + 1 + (places > thresholds[tree][node])
    return Forest(directions, thresholds)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, summed in the order of the components, so that equal vectors
    have equal results wherever they stand."""
    total = np.zeros(len(left))
    for k in range(left.shape[1]):
        total += left[:, k] * right[:, k]
    return total


def _assign(forest: Forest, parts: dict[int, tuple[int, int]], count: int | None):
    """Rows of (block, id, vector): one for each leaf of a vector, or with `count`
    for each leaf that a query sees. `parts` says into how many runs of vectors and
    of queries a full leaf is split; each run of one meets each of the other."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                vectors = _unit(_matrix(part.column("vector")))
                leaves = forest.leaves(vectors).tolist() if count is None else [forest.search(v, count) for v in vectors]
                blocks, rows = [], []
                for row, (own, listed) in enumerate(zip(part.column("id").to_pylist(), leaves)):
                    for leaf in listed:
                        members, queries = parts.get(leaf, (1, 1))
                        if count is None:
                            runs = [own % members * queries + q for q in range(queries)]
                        else:
                            runs = [m * queries + own // 7 % queries for m in range(members)]
                        blocks += [(leaf << 32) + run for run in runs]
                        rows += [row] * len(runs)
                taken = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *taken.columns], ["block", "id", "vector"])

    return work


def _rank(k: int):
    def work(queries: pa.Table, members: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(queries) and len(members):
            asked, own = _matrix(queries["vector"]), queries["id"].to_numpy()
            given, ids = _matrix(members["vector"]), members["id"].to_numpy()
            units, sizes = _unit(given), np.sqrt(_dot(given, given))
            step = max(1, 4_000_000 // len(ids))
            for first in range(0, len(own), step):
                part, names = asked[first : first + step], own[first : first + step]
                rough = _unit(part) @ units.T
                rough[names[:, None] == ids] = -2
                last = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                q, m = np.nonzero(rough >= np.maximum(last - 1e-9, -1.5)[:, None])
                exact = _dot(part[q], given[m]) / (np.sqrt(_dot(part, part))[q] * sizes[m])
                order = np.lexsort((ids[m], -exact, q))
                q, m, exact = q[order], m[order], exact[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                for column, values in zip(out, (names[q], ids[m], exact)):
                    column.append(values[best])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    return work


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not 0."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = SHARE, trees: int = TREES) -> DataFrame:
    """The `k` vectors found nearest to each query by cosine.

    `vectors` has vec_id and embedding; `is_query` picks the queries, by a condition
    on them. Returns query_id, rank (from 1), vec_id and score, ties going to the
    smaller vec_id. All rows but those with the query's own id are candidates; with
    fewer than `k`, all are returned that were found. Rows without an id or a
    direction take no part, nor do those whose length isn't the most common one.
    Rows that repeat an id and a vector count once.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = lengths
    rows = rows.where(F.size("embedding") == length).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asked"))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / total).select("vector").limit(2 * SAMPLE)
    sample = _matrix(drawn.toArrow()["vector"]) if total > 1 else np.ones((1, length))
    forest = fit_forest(_unit(sample), trees)
    count = max(MIN_LEAVES, round(share * trees * 2**forest.depth))

    def assigned(df: DataFrame, parts: dict[int, tuple[int, int]], count: int | None) -> DataFrame:
        kind = df.schema["vector"].dataType.simpleString()
        return df.select("id", "vector").mapInArrow(_assign(forest, parts, count), f"block long, id long, vector {kind}")

    def leaf_sizes(df: DataFrame, count: int | None) -> dict[int, int]:
        return dict(assigned(df, {}, count).groupBy(F.shiftright("block", 32)).count().toArrow().to_pandas().itertuples(index=False, name=None))

    asked = rows.where("asked")
    members, queries = leaf_sizes(rows, None), leaf_sizes(asked, count)
    parts = {leaf: (-(-n // BLOCK), -(-queries.get(leaf, 1) // BLOCK)) for leaf, n in members.items()}
    parts = {leaf: split for leaf, split in parts.items() if split != (1, 1)}
    ranked = assigned(asked, parts, count).groupBy("block").cogroup(assigned(rows, parts, None).groupBy("block")).applyInArrow(
        _rank(k), "query_id long, vec_id long, score double")
    best = ranked.groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id")).alias("found"))
    return best.select("query_id", F.posexplode(F.slice(F.sort_array("found"), 1, k)).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
