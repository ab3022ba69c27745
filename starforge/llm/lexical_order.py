"""An order of documents in which those with similar terms lie close together.

A tree halves a sample of documents again and again, each time along the
direction in which their weighted terms differ most. Every document of the
corpus goes down the tree to a leaf, and has a position along the leaf's own
direction. Sorting by leaf and position brings similar documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SAMPLE = 2048  # documents that shape the tree, on average
DEEPEST = 7  # halvings, so that about 16 of them are left in a leaf
SLOTS_LOG2 = 12  # terms are hashed into so many slots


@dataclass
class TermTree:
    """Inverse document frequency by term id; direction and cut by node, where node k has the children 2k and 2k + 1."""

    idf: np.ndarray
    directions: np.ndarray
    cuts: np.ndarray

    def place(self, ids: np.ndarray) -> tuple[int, float]:
        """Leaf and position of a document."""
        slots, values = weighted_terms(ids, self.idf)
        node = 1
        while True:
            position = float(self.directions[node].take(slots) @ values)
            if 2 * node >= len(self.cuts):
                return node, position
            node = 2 * node + int(position > self.cuts[node])


def distinct_terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``np.unique`` with counts, but several times faster for ids of 16 bits, which a stable sort takes by digits."""
    ids = np.sort(ids, kind="stable")
    ends = np.ones(len(ids), bool)
    np.not_equal(ids[1:], ids[:-1], out=ends[:-1])
    last = np.flatnonzero(ends)
    return ids[last], np.diff(last, prepend=-1)


def weighted_terms(ids: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a document's distinct terms; the weights have length 1."""
    terms, counts = distinct_terms(ids)
    values = np.sqrt(counts) * idf[terms]
    slots = (terms.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - SLOTS_LOG2)
    return slots.astype(np.intp), (values / (np.linalg.norm(values) + 1e-9)).astype(np.float32)


def main_direction(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """First principal component of ``rows`` by power iteration."""
    middle = rows.mean(0)
    along = rng.normal(size=len(rows)).astype(np.float32)
    for _ in range(15):
        direction = along @ rows - along.sum() * middle
        along = rows @ direction - middle @ direction
        along /= np.linalg.norm(along) + 1e-9
    return along @ rows - along.sum() * middle


def grow(dense: np.ndarray, idf: np.ndarray) -> TermTree:
    """A tree from the weighted terms of some documents, one row each."""
    rng, depth = np.random.default_rng(1), DEEPEST
    directions, cuts = np.zeros((2 << depth, dense.shape[1]), np.float32), np.zeros(2 << depth)
    members = {1: np.arange(len(dense))}
    for node in range(1, 2 << depth):
        inside = members.pop(node)
        if len(inside) > 1:
            directions[node] = main_direction(dense[inside], rng)
        position = dense[inside] @ directions[node]
        cuts[node] = np.median(position) if len(inside) else 0
        members[2 * node], members[2 * node + 1] = inside[position <= cuts[node]], inside[position > cuts[node]]
    return TermTree(idf, directions, cuts)


def sample_of(docs: DataFrame) -> DataFrame:
    """About ``SAMPLE`` rows, however many ``docs`` has."""
    return docs.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)


def learn(sample: DataFrame, dtype: str) -> TermTree:
    """A tree for the token ids of some documents (column ``ids``, bytes of ``dtype``).

    Terms are counted and weighted in the tasks; the driver gets one number for each term
    and one short vector for each document, whatever their length.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.frombuffer(ids.as_buffer(), dtype)) for ids in batch.column(0)]
            yield pa.record_batch([pa.array(np.concatenate(found).astype(np.int64))], names=["term"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 1 << SLOTS_LOG2), np.float32)
            for row, ids in zip(rows, batch.column(0)):
                np.add.at(row, *weighted_terms(np.frombuffer(ids.as_buffer(), dtype), idf))
            yield pa.record_batch([pa.array([row.tobytes() for row in rows], pa.binary())], names=["weights"])

    ids = sample.select("ids")
    spread = np.zeros(np.iinfo(dtype).max + 1 if np.dtype(dtype).itemsize <= 2 else 1 << 20)
    for term, documents in ids.mapInArrow(count, "term long").groupBy("term").count().collect():
        spread[term] = documents
    idf = np.log1p((sample.count() - spread + 0.5) / (spread + 0.5))
    weights = [np.frombuffer(r.weights, np.float32) for r in ids.mapInArrow(weigh, "weights binary").collect()]
    return grow(np.array(weights).reshape(-1, 1 << SLOTS_LOG2), idf)
