"""Packing of tokenized documents into training sequences of equal length.

Every task streams its documents through a pool. A document's full windows leave
at once; what remains of it, less than a window, waits in the pool. When the pool
holds enough for a batch of windows, multiway differencing (Karmarkar and Karp)
deals it out: partial partitions are merged largest difference first, the fullest
window of one with the emptiest of the other, until near-equal windows are left.
What a window then holds beyond its capacity is cut off and fills the others.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.words import text_runs, tidy

#: Windows that are filled together.
POOL_WINDOWS = 48
#: Distinct words and stems whose ids a Python worker keeps, and the longest such word.
KNOWN_WORDS, KNOWN_STEMS, WORD_CHARS = 400_000, 100_000, 40
#: Bytes of text whose words are looked up together.
ENCODED_BYTES = 1 << 22
#: Letters whose lower case is one letter, then marks other than an apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

PIECES = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    The tokenizer must fold case, split at blanks and between letters and marks,
    and keep nothing of the blanks, as one does that has word ends. A word then
    always has the same ids, so Arrow finds the distinct words of many texts, and
    only those not seen before are tokenized. One that is only Latin letters, with or
    without marks after them, goes straight to the tokenizer's model, any other
    through the whole tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the model spells each character; some write bytes as letters.
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(33, 256)) if PLAIN_WORD.fullmatch(f"a{c}")}
        self.stems: dict[str, bytes] = {}
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _stem(self, stem: str) -> bytes:
        ids = self.stems.get(stem)
        if ids is None:
            ids = _as_bytes([token.id for token in self.tokenizer.model.tokenize(stem.translate(self.spelling))])
            if len(self.stems) >= KNOWN_STEMS:
                self.stems.clear()
            if len(stem) <= WORD_CHARS:
                self.stems[stem] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            stem = self._stem(plain[1].lower())
            return stem + self._stem(plain[2]) if plain[2] else stem
        return _as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        short = pc.less_equal(pc.utf8_length(words), WORD_CHARS)
        room = KNOWN_WORDS - len(self.words)
        self.words = pa.concat_arrays([self.words, words.filter(short)[:room]])
        self.ids = pa.concat_arrays([self.ids, ids.filter(short)[:room]])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for _, part in text_runs(texts, ENCODED_BYTES):
            split = pc.split_pattern(pc.replace_substring(part, "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            place = pc.index_in(words.dictionary, self.words)
            new = words.dictionary.filter(place.is_null())
            new_ids = pa.array(map(self._word, new.to_pylist()), pa.large_binary())
            place = place.fill_null(-1).to_numpy().copy()
            place[place < 0] = np.arange(len(self.words), len(self.words) + len(new))
            ids = pa.concat_arrays([self.ids, new_ids]).take(pa.array(place[words.indices]))
            if len(self.words) < KNOWN_WORDS:
                self._remember(new, new_ids)
            _, ends, data = ids.buffers()
            ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
            for begin, end in zip(ends, ends[1:]):
                yield data[begin:end].to_pybytes()


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Piece(NamedTuple):
    """A run of a document's tokens; `ids` has four bytes for each."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items out to so many windows of near-equal load; returns the items'
    indexes by window."""
    heap = []
    for i, length in enumerate(lengths):
        heap.append((-length, i, [(length, (i,))] + [(0, ())] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, most = heapq.heappop(heap)
        _, _, less = heapq.heappop(heap)
        merged = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(most, reversed(less))]
        merged.sort(reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    return [list(items) for _, items in heap[0][2]] if heap else []


def fill(pieces: list[Piece], capacity: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of at most `capacity` tokens, and the pieces that are left over.
    All windows are full but for the last time, when one more is dealt out, and all
    together have room for less than a window."""
    total = sum(p.length for p in pieces)
    count = -(-total // capacity) if last else total // capacity
    if not count:
        return [], pieces
    windows, spare = [], []
    for items in difference([p.length for p in pieces], count):
        window, room = [], capacity
        for i in items:
            piece = pieces[i]
            if piece.length > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            if piece.length:
                window.append(piece)
                room -= piece.length
        windows.append((window, room))
    spare.sort(key=lambda p: p.length)
    for window, room in windows:
        while room and spare:
            piece = spare.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            window.append(piece)
            room -= piece.length
    return [window for window, _ in windows], spare


def _pack(tokenizer: str, capacity: int, end_id: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(tokenizer), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        pool: list[Piece] = []
        full: list[list[Piece]] = []
        waiting, kind = 0, None

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for p in window:
                    out.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset))
                    offset += p.length
                sequence += 1
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            kind = batch.column("doc_id").type
            for doc_id, ids in zip(batch.column("doc_id"), encoder.encode(batch.column("text"))):
                ids += end
                size, doc_id = len(ids) // 4, doc_id.as_py()
                whole = size - size % capacity
                full += ([Piece(doc_id, at, ids[4 * at : 4 * (at + capacity)], size)] for at in range(0, whole, capacity))
                if whole < size:
                    pool.append(Piece(doc_id, whole, ids[4 * whole :], size))
                    waiting += size - whole
                if waiting >= POOL_WINDOWS * capacity:
                    windows, pool = fill(pool, capacity, last=False)
                    waiting = sum(p.length for p in pool)
                    full += windows
                if len(full) >= POOL_WINDOWS:
                    yield rows(full)
                    full = []
        full += fill(pool, capacity, last=True)[0]
        if full:
            yield rows(full)

    return work


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most `capacity`
    tokens; each token lands in exactly one piece.

    `tokenizer` is the JSON text of a tokenizer that splits at blanks. A
    document's tokens end with `end_id`; a null or empty text has that one alone.
    Returns for each piece doc_id, start (tokens of the document before it),
    length, ids (little-endian 32-bit integers), doc_tokens, sequence_id and
    offset (its place in the sequence). Only the last batch of a task has room, less
    than a sequence in all. Null and repeated ids are kept as they are, one document for each row.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(tidy(_pack(tokenizer, capacity, end_id)), PIECES.format(kind))
