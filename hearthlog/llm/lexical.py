"""Ranked search for words by hashed max-sketches.

What each word adds to a document's score, its impact, is folded into a small sketch
of the document: every word has a slot by its hash, and a slot keeps the highest impact
of its words. Looking up a query's words in the sketch gives a score that the document
can't exceed. Documents are scored exactly in descending order of that bound, until it
falls below the last result found so far; the others need no exact score.

Scores are whole numbers, so the ranking doesn't depend on how the work is divided.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.staging import staged
from hearthlog.llm.words import byte_table, mix, text_blocks, word_hashes

#: ASCII bytes that no word holds: all but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
SLOTS = 4096
#: Documents with a sketch at a time (16 MB).
SKETCHES = 1024
#: Words of the queries that go to every task at once. With more, queries are answered
#: run by run, each run reading all documents.
RUN_WORDS = 1_000_000
#: A word that stands tf times in a document adds tf / (tf + 0.8 * m) of its weight, in
#: millionths. m is 1 for a document of average length; 90 % of it follow the length.
SATURATION, LENGTH_PERCENT = 8, 90


@dataclass
class Query:
    """A query's distinct words by hash, with their weights in the corpus."""

    item_id: int | None
    words: np.ndarray
    weights: np.ndarray


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table(SEPARATORS)
    for batch in batches:
        for first, data, bounds in text_blocks(batch.column("text")):
            words, spans = word_hashes(data, bounds, table)
            rows = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(spans))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), pa.array(words.view(np.int64))], ["item_id", "word"])


def _frequencies(asked: np.ndarray):
    """Rows of (word, n): in how many documents a word of `asked` (sorted) stands, by
    its place there; at -1 the number of documents with words, at -2 that of all words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found, docs, total = byte_table(SEPARATORS), np.zeros(len(asked), np.int64), 0, 0
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text")):
                words, spans = word_hashes(data, bounds, table)
                sizes = np.diff(spans)
                docs, total = docs + int((sizes > 0).sum()), total + len(words)
                place = np.minimum(np.searchsorted(asked, words), len(asked) - 1)
                hit = asked[place] == words
                pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(asked) + place[hit])
                found += np.bincount(pairs % len(asked), minlength=len(asked))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *seen.tolist()], pa.int64()), pa.array([docs, total, *found[seen].tolist()], pa.int64())], ["word", "n"])

    return work


@dataclass
class Postings:
    """The words of some documents: for each pair of document and word its key, in
    order, and what the word is worth there. A document's sketch is a column."""

    keys: np.ndarray
    impacts: np.ndarray
    salts: np.ndarray
    sketches: np.ndarray

    def exact(self, docs: np.ndarray, query: Query) -> np.ndarray:
        """The scores of documents for a query."""
        keys = self.salts[docs, None] ^ query.words
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.impacts[place], 0) @ query.weights


def slots(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(SLOTS)).astype(np.int64)


def fold(words: np.ndarray, sizes: np.ndarray, docs: int, total: int) -> Postings:
    """Postings and sketches of documents whose words stand one after the other;
    `docs` and `total` are the documents and words of the corpus."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    salts = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
    keys, first, tf = np.unique(words ^ salts[owner], return_index=True, return_counts=True)
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes.astype(np.int64) * docs // total
    impacts = 1_000_000_000 * tf // (1000 * tf + SATURATION * length[owner[first]])
    sketches = np.zeros(SLOTS * len(sizes), np.int32)
    np.maximum.at(sketches, slots(words[first]) * len(sizes) + owner[first], impacts.astype(np.int32))
    return Postings(keys, impacts, salts, sketches.reshape(SLOTS, -1))


@dataclass
class Best:
    """The best documents found for a query so far, by descending score, then id."""

    k: int
    scores: np.ndarray
    ids: np.ndarray

    @property
    def threshold(self) -> int:
        """The score that another document needs; equal scores are told apart by id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def rescore(best: Best, query: Query, postings: Postings, ids: np.ndarray) -> int:
    """Score documents exactly from the highest bound down, until no bound reaches the
    threshold. Returns how many were scored."""
    bounds = query.weights @ postings.sketches[slots(query.words)]
    order = np.flatnonzero(bounds >= best.threshold)
    order = order[np.argsort(-bounds[order])]
    done, step = 0, best.k
    while done < len(order) and bounds[order[done]] >= best.threshold:
        docs = order[done : done + step]
        best.add(postings.exact(docs, query), ids[docs])
        done, step = done + len(docs), 2 * step
    return done


def _search(queries: list[Query], docs: int, total: int, k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, none = byte_table(SEPARATORS), np.zeros(0, np.int64)
        best = [Best(k, none, none) for _ in queries]
        for batch in batches:
            own = batch.column("doc_id").to_numpy()
            for row, data, bounds in text_blocks(batch.column("text")):
                words, spans = word_hashes(data, bounds, table)
                for first in range(0, len(spans) - 1, SKETCHES):
                    part = spans[first : first + SKETCHES + 1]
                    if part[-1] > part[0]:
                        postings = fold(words[part[0] : part[-1]], np.diff(part), docs, total)
                        for found, query in zip(best, queries):
                            rescore(found, query, postings, own[row + first : row + first + len(part) - 1])
        sizes = [len(found.ids) for found in best]
        yield pa.RecordBatch.from_arrays([
            pa.array([q.item_id for q, n in zip(queries, sizes) for _ in range(n)], pa.int64()),
            pa.array(np.concatenate([none, *(f.ids for f in best)])), pa.array(np.concatenate([none, *(f.scores for f in best)])),
        ], ["item_id", "doc_id", "score"])

    return work


def weight(docs: int, holding: int) -> int:
    """Weight of a word that `holding` of `docs` documents hold, in thousandths."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def _answer(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame | None:
    """The k best documents of each task for each query; None in a corpus without words."""
    words = np.unique(asked["word"].to_numpy().view(np.uint64))
    counted = docs.mapInArrow(_frequencies(words), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counted["word"].to_pylist(), counted["n"].to_pylist()))
    if not found.get(-2):
        return None
    weights = np.array([weight(found[-1], found.get(place, 0)) for place in range(len(words))], np.int64)
    by_item: dict[int | None, list[int]] = {}
    for item, place in zip(asked["item_id"].to_pylist(), np.searchsorted(words, asked["word"].to_numpy().view(np.uint64)).tolist()):
        by_item.setdefault(item, []).append(place)
    queries = [Query(item, words[places], weights[places]) for item, places in by_item.items()]
    named = docs.where("doc_id is not null")
    return named.mapInArrow(_search(queries, found[-1], found[-2], k), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents (doc_id, text) with the highest scores for each query
    (item_id, text): item_id, rank (from 1), doc_id and score.

    Words are runs of ASCII letters and digits and of any other characters beyond
    ASCII, A-Z folded to lower case. A query's score is the sum over its distinct words.
    Only documents with a score above 0 are returned, equal ones by ascending id. Null
    and empty texts have no words and are never found, nor ask for anything. Documents
    without an id count in the statistics but can't be returned; a document that
    repeats takes a rank for each row. Queries that share an id, null included, are one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _query_words, "item_id long, word long")
    words = staged(words.distinct(), "query-words")
    runs = -(-words.count() // RUN_WORDS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(runs))
    answers = [_answer(rows, asked, k) for r in range(runs) if len(asked := words.where(part == r).toArrow())]
    answers = [a for a in answers if a is not None]
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, answers).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
