"""Packing documents into training windows with lexically similar neighbours.

The whole corpus is sorted so that lexically similar documents lie together, and
then cut into shards of a bounded number of tokens. A shard holds a BM25 index of
its documents' token ids. The next unused document seeds a window; the index
returns its best unused neighbours, which fill the window in order of their
scores, but never two copies of one document. The neighbour that no longer fits
is cut, and its rest stays available. What is left of a shard at the end becomes
sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import lexical_order
from starforge.llm.encoding import id_encoder
from starforge.llm.frames import stored

SHARD_IDS = 4_000_000
SHARD_DOCUMENTS = 1 << 15
HEADROOM = 1.25  # partitions per full shard, as they differ in size and a cut leaves a small rest
COMMON = 8  # a term in more than one of so many documents gets a row with all their weights
RETURNED = 1024  # pieces that are handed on together
K1, B = 1.2, 0.75  # BM25's usual term saturation and length normalisation

Piece = tuple[int, int, int]  # document, first id, number of ids


class LexicalIndex:
    """BM25 postings over the distinct token ids of a shard's documents."""

    def __init__(self, docs: list[np.ndarray]):
        lengths, size = np.array([len(d) for d in docs]), len(docs)
        found = [lexical_order.distinct_terms(d) for d in docs]
        self.until = np.cumsum([len(terms) for terms, _ in found])
        self.terms = np.concatenate([terms for terms, _ in found])  # by document
        order = np.argsort(self.terms, kind="stable")
        self.owner = np.repeat(np.arange(size), np.diff(self.until, prepend=0))[order]  # by term, as all that follows
        seen = np.concatenate([counts for _, counts in found])[order].astype(np.float32)
        spread = np.bincount(self.terms)
        self.at = np.append(0, np.cumsum(spread))
        idf = np.log1p((size - spread + 0.5) / (spread + 0.5)).astype(np.float32)
        damp = K1 * (1 - B + B * lengths / lengths.mean()).astype(np.float32)
        self.weight = np.repeat(idf, spread) * seen * (K1 + 1) / (seen + damp[self.owner])

        common = np.flatnonzero(spread * COMMON > size)
        self.row = np.full(len(spread), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), size), np.float32)
        for row, term in zip(self.rows, common):
            span = slice(self.at[term], self.at[term + 1])
            row[self.owner[span]] = self.weight[span]

    def scores(self, doc: int) -> np.ndarray:
        """Every document's score for all distinct terms of ``doc``."""
        terms = self.terms[self.until[doc - 1] if doc else 0:self.until[doc]]
        row = self.row[terms]
        asked = np.zeros(len(self.rows), np.float32)
        asked[row[row >= 0]] = 1
        total = (asked @ self.rows).astype(float)
        spans = [slice(self.at[t], self.at[t + 1]) for t in terms[row < 0]]
        if spans:
            total += np.bincount(np.concatenate([self.owner[s] for s in spans]),
                                 np.concatenate([self.weight[s] for s in spans]), len(total))
        return total


def pack_shard(docs: list[np.ndarray], window: int, names: list) -> Iterator[list[Piece]]:
    """Cut and group the shard's documents into sequences of at most ``window`` ids.

    Documents with the same name are copies of each other and never share a sequence.
    """
    first: dict = {}
    original = np.array([i if name is None else first.setdefault(name, i) for i, name in enumerate(names)])
    start = np.zeros(len(docs), int)
    left = np.array([len(d) for d in docs])
    for doc in np.flatnonzero(left >= window):
        for at in range(0, left[doc] - window + 1, window):
            yield [(int(doc), at, window)]
        start[doc], left[doc] = left[doc] // window * window, left[doc] % window
    index = LexicalIndex(docs)
    for seed in range(len(docs)):
        if not left[seed]:
            continue
        scores = index.scores(seed)
        scores[left == 0] = -np.inf
        doc, pieces, room = seed, [], window
        while room:
            n = int(min(left[doc], room))
            pieces.append((int(doc), int(start[doc]), n))
            start[doc] += n
            left[doc] -= n
            room -= n
            scores[original == original[doc]] = -np.inf
            doc = scores.argmax()
            if scores[doc] == -np.inf:
                break
        yield from [pieces] if not room else powers_of_two(pieces)


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence into sequences whose lengths are falling powers of two."""
    total = sum(n for _, _, n in pieces)
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequence = []
        while room:
            doc, at, n = pieces.pop()
            used = min(n, room)
            sequence.append((doc, at, used))
            room -= used
            if used < n:
                pieces.append((doc, at + used, n - used))
        yield sequence


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096,
         with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``window`` token ids.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. A document
    is its text's ids and ``end_id``; a NULL or empty text is ``end_id`` alone.
    Rows that repeat a ``doc_id`` are packed into different sequences. One row per piece:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. With
    ``with_ids`` the ids follow as ``ids``.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        encoder = id_encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            yield batch, [np.concatenate([encoder.encode(text), end]) for text in batch.column(1).to_pylist()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in encoded(batches):
            yield pa.record_batch([pa.array([x.tobytes() for x in ids], pa.binary())], names=["ids"])

    def encode_and_sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encoded(batches):
            leaves, positions = zip(*[tree.value.place(x) for x in ids]) if ids else ((), ())
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64()),
                                   pa.array(leaves, pa.int64()), pa.array(positions, pa.float64())],
                                  names=["doc_id", "ids", "n_ids", "leaf", "position"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        rows, held = [], 0
        for batch in batches:
            for arrival, doc_id, ids in zip(*[c.to_pylist() for c in batch.columns[:3]]):
                rows.append((arrival, doc_id, np.frombuffer(ids, dtype)))
                held += len(rows[-1][2])
                if held >= SHARD_IDS or len(rows) >= SHARD_DOCUMENTS:
                    yield in_order(rows)
                    rows, held = [], 0
        if rows:
            yield in_order(rows)

    def in_order(rows: list[tuple]) -> tuple[list, list[np.ndarray]]:
        rows.sort(key=lambda row: row[0])  # windows are begun in the order of the input
        return [doc_id for _, doc_id, _ in rows], [ids for *_, ids in rows]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_encoder.cache_clear()  # the worker may have encoded before; a shard needs the room
        sequence = TaskContext.get().partitionId() << 32
        head = next(batches, None)
        if head is None:
            return
        layout = pa.schema([("doc_id", head.schema.field(1).type), *[(f, pa.int64()) for f in fields],
                            *[("ids", pa.list_(pa.int64()))] * with_ids])
        for names, docs in shards(chain([head], batches)):
            rows = []
            for pieces in pack_shard(docs, window, names):
                if len(rows) >= RETURNED:
                    yield as_batch(rows, layout)
                    rows = []
                offset = 0
                for doc, at, n in pieces:
                    ids = docs[doc][at:at + n].astype("<u4")
                    row = (names[doc], at, n, zlib.crc32(ids), len(docs[doc]), sequence, offset)
                    rows.append((*row, ids) if with_ids else row)
                    offset += n
                sequence += 1
            yield as_batch(rows, layout)

    def as_batch(rows: list[tuple], layout: pa.Schema) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), layout)], schema=layout)

    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    fields = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = f"doc_id {key}, " + ", ".join(f"`{f}` long" for f in fields) + ", ids array<long>" * with_ids
    dtype = id_encoder(tokenizer_path).dtype.str
    sample = stored(lexical_order.sample_of(docs).mapInArrow(encode, "ids binary"), "packing-sample")
    tree = docs.sparkSession.sparkContext.broadcast(lexical_order.learn(sample, dtype))
    placed = stored(docs.mapInArrow(encode_and_sort, f"doc_id {key}, ids binary, n_ids long, leaf long, position double")
                    .withColumn("arrival", F.monotonically_increasing_id()), "packing-ids")
    documents, total = placed.agg(F.count("*"), F.coalesce(F.sum("n_ids"), F.lit(0))).first()
    parts = max(1, ceil(HEADROOM * max(total / SHARD_IDS, documents / SHARD_DOCUMENTS)))
    # The arrival splits documents of the same place, however many they are.
    by_place = ["leaf", "position", "arrival"]
    return (placed.select("arrival", "doc_id", "ids", "leaf", "position").repartitionByRange(parts, *by_place)
            .sortWithinPartitions(*by_place).mapInArrow(place, schema))
