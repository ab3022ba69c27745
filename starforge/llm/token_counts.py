"""Token counts of whole texts through a two-tier lookup, without shuffling words.

A broadcast table answers the corpus's frequent chunks; each Python worker
encodes the others once and keeps them in a bounded cache.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.encoding import PieceCounter, piece_counter
from starforge.llm.frames import merged

FREQUENT = 50_000
COUNTED = 8  # chunks that a task counts at once, as a multiple of those it reports


def most_frequent(seen: Counter[str], size: int) -> Counter[str]:
    """At most ``size`` chunks of a summary, less the count of the next one.

    Taking off that count bounds the error of every chunk, also after many rounds.
    """
    if len(seen) <= size:
        return seen
    floor = sorted(seen.values(), reverse=True)[size]
    return Counter({c: n - floor for c, n in seen.items() if n > floor})


def frequent_chunks(docs: DataFrame, model_path: str, size: int = FREQUENT) -> dict[str, int]:
    """Token counts of about the ``size`` most frequent chunks of all texts.

    Every task sums up its texts in a bounded table of counts. Whole tables, never
    single chunks, are then merged a few at a time until one is left. The result only
    saves work: token counts do not depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update([c for c in PieceCounter.split(text) if len(c) <= 64])
                if len(seen) > COUNTED * size:
                    seen = most_frequent(seen, size)
        yield summary(seen)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for chunks, counts in zip(*[column.to_pylist() for column in batch.columns]):
                for chunk, n in zip(chunks, counts):
                    seen[chunk] += n
        yield summary(seen)

    def summary(seen: Counter[str]) -> pa.RecordBatch:
        top = most_frequent(seen, size)
        return pa.record_batch([pa.array([list(top)], pa.list_(pa.string())), pa.array([list(top.values())], pa.list_(pa.int64()))],
                               names=["chunks", "counts"])

    tables = docs.where("text <> ''").select("text").mapInArrow(count, "chunks array<string>, counts array<long>")
    found = merged(tables, add, "frequent-chunks")
    counter = piece_counter(model_path)
    return {c: counter.seen[c] for c, n in zip(found["chunks"], found["counts"]) if n > 1} if found else {}


def token_counts(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. One row
    per row comes back, repeated ones too. A NULL or empty text has 0 bytes and
    0 tokens; special strings inside a text count as the model sees plain text.
    """
    docs = docs.select("doc_id", "text")
    table = docs.sparkSession.sparkContext.broadcast(frequent_chunks(docs, model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, frequent = piece_counter(model_path), table.value
        for batch in batches:
            tokens = [counter.count(text, frequent) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    key = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return (sized.mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
