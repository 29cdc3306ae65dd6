"""Pack tokenized documents into training windows of near-equal length.

Documents are cut into pieces of bounded length, and the pieces of each run of
about a million tokens are dealt to ``ceil(tokens / window)`` windows by the
Karmarkar-Karp differencing method: the two partial partitions with the
largest imbalances are merged so that the long windows of one meet the short
ones of the other, until one partition is left. If its longest window is over
the capacity, the number of windows rises by one and the pieces are dealt
again. Windows end up within a few tokens of each other, so only about one
window in a million tokens is lost to padding.

A task streams its documents and keeps one run at a time in memory; nothing is
shuffled. A run never spans two tasks, so window numbers are unique.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.llm.pretokens import (CONTRACTION, OTHER, PieceIds, added_tokens, letters_of,
                                     packed_ids, piece_patterns, pieces)

WORD = piece_patterns(rf"{CONTRACTION}|LETTER+|NUMBER|{OTHER}+")
#: Windows of one run; more windows mean less padding and more work per piece.
RUN_WINDOWS = 256


class WordBPE:
    """Ids of a lower-casing word BPE vocabulary (``tokenizers`` JSON), equal to the library's own."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        self._merge = tokenizer.model.tokenize
        self._words = PieceIds(self._encode_word)
        self._split, self._added = added_tokens(tokenizer)

    def _encode_word(self, word: str) -> bytes:
        return packed_ids([t.id for t in self._merge(letters_of(word))])

    def _plain(self, text: str) -> bytes:
        # Letter by letter, a capital sigma has one lower-case form wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self._words.__getitem__, pieces(WORD, text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        if self._split is None or not self._split.search(text):
            return self._plain(text)
        return b"".join(packed_ids([self._added[part]]) if part in self._added
                        else self._plain(part) for part in self._split.split(text))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordBPE:
    return WordBPE(vocabulary)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` groups with near-equal sums; each group lists item numbers.

    Works on partial partitions, kept with their sums in falling order and the
    smallest sum taken off. Ties go to the earlier partition, so equal input
    gives equal output.
    """
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size if windows > 1 else 0, i, sums, [i] + [None] * (windows - 1)))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, held_a = heapq.heappop(heap)
        _, _, b, held_b = heapq.heappop(heap)
        sums = a + b[::-1]
        held = [y if x is None else x if y is None else (x, y) for x, y in zip(held_a, reversed(held_b))]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), made, sums, [held[i] for i in order.tolist()]))
        made += 1

    def items(held) -> list[int]:
        found, stack = [], [held]
        while stack:
            x = stack.pop()
            if isinstance(x, tuple):
                stack += x
            elif x is not None:
                found.append(x)
        return sorted(found)

    return [items(x) for x in heap[0][3]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows from ``ceil(sum / capacity)`` on that all hold their pieces."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = difference(sizes, windows)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return [g for g in groups if g]
        windows += 1


def pack(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = 4096, end_id: int = 2, piece: int | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a training window.

    Columns: ``id_col`` as given, ``start`` (ids of its document before it),
    ``length``, ``ids`` (binary: little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in that window,
    gapless from 0). Each document ends with ``end_id``, so null and empty
    texts are one piece of that id. Repeated rows are packed each on its own.
    Other columns of ``docs`` are not carried, whatever their names. Windows
    are written in one go by a task; ``piece`` (an eighth of the window
    unless given) bounds the length of a piece except where a piece fills a
    window by itself.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    most = piece or max(1, window // 8)
    end = packed_ids([end_id])
    id_field = docs.select(F.col(id_col)).schema[0]
    schema = T.StructType([id_field] + [T.StructField(n, t) for n, t in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
        ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(vocabulary), TaskContext.get().partitionId() << 36
        held, tokens, whole, kind = [], 0, [], None

        def rows(groups: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            columns = [[] for _ in schema]
            for group in groups:
                offset = 0
                for doc, start, ids, total in group:
                    for column, x in zip(columns, (doc, start, len(ids) // 4, ids, total, number, offset)):
                        column.append(x)
                    offset += len(ids) // 4
                number += 1
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), encoder.encode(text.as_py() or "") + end
                total, at = len(ids) // 4, 0
                while total - at >= window:
                    whole.append([(doc, at, ids[4 * at:4 * (at + window)], total)])
                    at += window
                while at < total:
                    held.append((doc, at, ids[4 * at:4 * (at + most)], total))
                    tokens += min(most, total - at)
                    at += most
                if len(whole) >= RUN_WINDOWS:
                    yield rows(whole)
                    whole = []
                if tokens >= RUN_WINDOWS * window:
                    yield rows([[held[i] for i in g] for g in fill_windows([len(p[2]) // 4 for p in held], window)])
                    held, tokens = [], 0
        if held or whole:
            yield rows(whole + [[held[i] for i in g] for g in fill_windows([len(p[2]) // 4 for p in held], window)])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into windows of at most 4096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    packed = pack(docs, vocabulary_path or word_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
