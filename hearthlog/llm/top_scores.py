"""Exact search for the highest inner products by histogram selection.

Every query is scored against every vector, and no score is stored. Each task counts
its scores in a histogram per query; the sum of all histograms tells in which bin the
k-th highest score lies, and the next pass counts that bin alone, more finely. Once a
bin is one score wide, a last pass returns the scores from there upwards.

Vectors are multiplied by `SCALE` and rounded down first, so scores are whole numbers:
they are exact, don't depend on the order of summing, and ties are real ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BINS = 2048
#: Query components that go to every task at once (16 MB), and queries at most. More
#: queries are answered run by run, each run reading all vectors.
RUN_VALUES, RUN_QUERIES = 1 << 21, 4096
#: Scores that a task holds at once.
BLOCK = 2_000_000

RESULT = "query_id long, rank int, vec_id long, score long"


@dataclass
class Run:
    """Queries, and for each the scores that are counted next: those from `low` to below
    `high`, in bins of `width`, with `above` scores already known to be higher."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    above: np.ndarray

    @property
    def width(self) -> np.ndarray:
        return -(-(self.high - self.low) // BINS)


def _most(length: int) -> int:
    """The largest component for which every score has at most 61 bits."""
    return int((2.0**61 / length) ** 0.5)


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int = SCALE) -> np.ndarray:
    """Vectors as rows of whole numbers: floor(scale * x), computed in doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    given = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    most = _most(given.shape[1])
    return np.clip(np.floor(scale * given), -most, most).astype(np.int64)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products. In doubles, which are fast, while those hold every sum."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2.0**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _blocks(run: Run, batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first query, ids of vectors, scores), a vector's own id left out by a score
    below all others."""
    lowest = np.iinfo(np.int64).min
    for batch in batches:
        if not len(batch):
            continue
        ids, vectors = batch.column("id").to_numpy(), whole_numbers(batch.column("vector"), scale)
        step = max(1, BLOCK // len(ids))
        for first in range(0, len(run.ids), step):
            scores = _products(run.vectors[first : first + step], vectors)
            scores[run.ids[first : first + step, None] == ids] = lowest
            yield first, ids, scores


def _histograms(run: Run, k: int, scale: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, width = np.zeros((len(run.ids), BINS), np.int64), run.width
        for first, _, scores in _blocks(run, batches, scale):
            rows = slice(first, first + len(scores))
            inside = (scores >= run.low[rows, None]) & (scores < run.high[rows, None])
            query = np.nonzero(inside)[0]
            bins = (scores[inside] - run.low[rows][query]) // width[rows][query]
            counts[rows] += np.bincount(query * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
        for first in range(0, len(counts), 256):
            part = counts[first : first + 256]
            higher = part[:, ::-1].cumsum(axis=1)[:, ::-1] - part
            # Under a task's own k-th score nothing can be the k-th of all.
            wanted = k - run.above[first : first + 256]
            query, bins = np.nonzero((part > 0) & (higher < wanted[:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query + first), pa.array(bins), pa.array(part[query, bins]), pa.array(wanted[query])], ["query", "bin", "n", "wanted"])

    return work


def _located(counted: DataFrame) -> DataFrame:
    """(query, bin, higher): where each query's k-th score is, and how many scores of
    the histogram are in higher bins. No row for a query with fewer than k scores."""
    whole = counted.groupBy("query", "bin", "wanted").agg(F.sum("n").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    found = whole.withColumn("reached", reached).where("reached >= wanted")
    return found.groupBy("query").agg(F.max(F.struct("bin", (F.col("reached") - F.col("n")).alias("higher"))).alias("at")).select("query", "at.*")


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k highest of each query among (query, id, score), ties to smaller ids."""
    query, ids, scores = found
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [column[order][first] for column in found]


def _from_threshold(run: Run, k: int, scale: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for first, ids, scores in _blocks(run, batches, scale):
            query, vector = np.nonzero(scores >= run.low[first : first + len(scores), None])
            more = (query + first, ids[vector], scores[query, vector])
            kept = _best([np.concatenate(pair) for pair in zip(kept, more)], k)
        yield pa.RecordBatch.from_arrays([pa.array(run.ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["query_id", "vec_id", "score"])

    return work


def _answer(rows: DataFrame, asked: pa.Table, norm: float, k: int, scale: int) -> DataFrame:
    """The k highest scores of each query of a run."""
    vectors = whole_numbers(asked["vector"], scale)
    reach = np.minimum(np.linalg.norm(vectors.astype(np.float64), axis=1) * norm * (1 + 1e-9) + 1, 2.0**61).astype(np.int64)
    run = Run(asked["id"].to_numpy(), vectors, -reach, reach + 1, np.zeros(len(vectors), np.int64))
    while True:
        width = run.width
        at = _located(rows.mapInArrow(_histograms(run, k, scale), "query long, bin long, n long, wanted long")).toArrow()
        query, bins, higher = (at[name].to_numpy() for name in ("query", "bin", "higher"))
        # Queries with fewer than k candidates are located nowhere and keep their whole range.
        low, high, above = run.low.copy(), run.high.copy(), run.above.copy()
        low[query] += bins * width[query]
        high[query] = np.minimum(low[query] + width[query], high[query])
        above[query] += higher
        run = Run(run.ids, vectors, low, high, above)
        if width[query].max(initial=1) == 1:
            return rows.mapInArrow(_from_threshold(run, k, scale), "query_id long, vec_id long, score long")


def finite(vector: Column) -> Column:
    """Whether a vector has components, all of them numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The `k` vectors with the highest inner product for each query: query_id, rank
    (from 1), vec_id and score, ties going to the smaller vec_id.

    `vectors` has vec_id and embedding; `is_query` picks the queries, by a condition on
    them. Candidates are all rows with another id than the query's; with fewer than
    `k`, all are returned. Rows without an id take no part, nor do vectors that are
    null, empty, or hold a null or a number that isn't finite, nor those whose length
    isn't the most common one. A query id that repeats is asked once, with its smallest
    vector; a candidate that repeats takes a rank for each row. Components too large
    for 64-bit scores are cut to the largest that isn't.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = rows.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.max(F.sqrt(square)).alias("norm"), F.count_if(is_query).alias("asked"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None or not common.asked:
        return spark.createDataFrame([], RESULT)
    length = common.length
    rows = rows.where(F.size("embedding") == length)
    asked = rows.where(is_query).groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("embedding").alias("vector"))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    runs = -(-common.asked // max(1, min(RUN_QUERIES, RUN_VALUES // length)))
    # Rounding down moves each component by less than one.
    norm = min(scale * common.norm + length**0.5, _most(length) * length**0.5)
    part = F.pmod(F.xxhash64("id"), F.lit(runs))
    answers = [_answer(rows, table, norm, k, scale) for r in range(runs) if len(table := asked.where(part == r).toArrow())]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, answers).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


#: The same by comparing all pairs, for the table `embeddings`, every hundredth vector and ten results.
TOP_SCORES_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
