"""Similarity digests of documents from their improbable byte windows.

Every window of a text has an entropy class. The rarer its class is in the
corpus, the more telling the window. In each run of consecutive windows the
rarest one wins; windows that win a quarter of a run's length are the text's features. A feature sets
a few bits in a Bloom filter; full filters are followed by new ones. Two texts
are alike as far as their filters share more bits than chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 16  # bytes of a window
RUN = 32  # windows among which the rarest wins
CLASSES = 1000
FILTER_BYTES, FILTER_FEATURES, BITS_PER_FEATURE = 256, 160, 5
# c * log2(c) for a byte value's count c, in fixed point so that sums stay exact.
_LOG = np.round(np.arange(WIDTH + 2) * np.log2(np.maximum(np.arange(WIDTH + 2), 1)) * (1 << 20)).astype(np.int64)
_STEP = np.diff(_LOG)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy class, 0 to ``CLASSES``, of every window of ``WIDTH`` bytes."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WIDTH):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    entering, leaving = np.cumsum(_STEP[before]), np.cumsum(_STEP[after])
    crowding = entering[WIDTH - 1:].copy()
    crowding[1:] -= leaving[:len(data) - WIDTH]
    return CLASSES - crowding * CLASSES // _LOG[WIDTH]


def features(data: bytes, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the windows that win often, in text order; a text below ``WIDTH`` bytes is one window."""
    if not data:
        return np.empty(0, np.uint64)
    text = np.frombuffer(data.ljust(WIDTH, b"\0"), np.uint8)
    key = (ranks[entropy_classes(text)] << 40) + np.arange(len(text) - WIDTH + 1)
    run = min(RUN, 1 << max(0, (len(key) // 8).bit_length() - 1))  # short texts need shorter runs
    best, span = key, 1
    while span < run:
        best, span = np.minimum(best[:-span], best[span:]), span * 2
    wins = np.bincount(best & ((1 << 40) - 1))
    chosen = np.flatnonzero(wins >= max(1, run // 4))
    hashes = np.zeros(len(chosen), np.uint64)
    for i in range(WIDTH):
        hashes = (hashes ^ text[chosen + i]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes


def filters(hashes: np.ndarray) -> np.ndarray:
    """Chained Bloom filters, one row of ``FILTER_BYTES`` for every ``FILTER_FEATURES`` features."""
    bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BYTES * 8), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        bits[row, (hashes >> np.uint64(11 * k)).astype(np.int64) % (FILTER_BYTES * 8)] = True
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: bits shared beyond chance, each filter of the longer chain against its best match."""
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    if not len(short):
        return float(not len(long))
    long, short = long.view(np.uint64), short.view(np.uint64)
    ones, size = np.bitwise_count(short).sum(1).astype(float), FILTER_BYTES * 8
    total = weight = 0.0
    for row in long:
        own = float(np.bitwise_count(row).sum())
        chance = own * ones / size
        shared = np.bitwise_count(row & short).sum(1) - chance
        total += own * max(0.0, (shared / np.maximum(np.maximum(own, ones) - chance, 1e-9)).max())
        weight += own
    return min(1.0, total / weight)


def digest_text(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def class_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of every entropy class over all texts, the rarest class first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                data = np.frombuffer(text.encode().ljust(WIDTH, b"\0"), np.uint8)
                seen += np.bincount(entropy_classes(data), minlength=CLASSES + 1)
        yield pa.record_batch([pa.array(np.arange(CLASSES + 1)), pa.array(seen)], names=["class", "n"])

    rows = (docs.where("text <> ''").select("text").mapInArrow(count, "class long, n long")
            .groupBy("class").agg(F.sum("n").alias("n")).collect())
    seen = np.zeros(CLASSES + 1, np.int64)
    for r in rows:
        seen[r["class"]] = r.n
    return np.argsort(np.argsort(seen, kind="stable"), kind="stable")


def neighbourhoods(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` in ranges of descending ``doc_id``; each range ends with a copy of the next one's first row.

    Adds ``part`` and ``borrowed``, which marks the copies. The last range ends
    with the very first row. Only one row per range moves twice.
    """
    cuts = sorted(set(docs.select(F.col("doc_id").cast("double").alias("id"))
                      .approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts))) or [0.0]
    slot = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="id", outputCol="slot", handleInvalid="keep")
    docs = slot.transform(docs.withColumn("id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))))
    docs = docs.withColumn("part", (len(cuts) - F.col("slot")).cast("int")).drop("id", "slot")
    # One row per range, as many as there are partitions.
    heads = docs.groupBy("part").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy()))
    heads = heads.select(F.col("part").alias("head_part"), "head", before.alias("before"))
    own = (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head"))
    places = F.when(F.col("before").isNull(), F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("borrowed"))))
    both = F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("borrowed")),
                   F.struct(F.col("before").alias("to"), F.lit(True).alias("borrowed")))
    return (docs.join(F.broadcast(heads), own, "left").withColumn("place", F.explode(places.otherwise(both)))
            .select("doc_id", "text", F.col("place.to").alias("part"), F.col("place.borrowed").alias("borrowed")))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Digest every text and an edited version of it, and compare both and the next document.

    ``docs`` holds a numeric ``doc_id`` and ``text``; NULL counts as empty. The
    next document has the next smaller id, or the largest after the smallest. In
    the edited text, the last half is replaced by the beginning of the next
    document. Of rows that repeat an id, one follows the other. An empty text has
    an empty digest, which is like another empty one only.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(class_ranks(docs))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, out = ranks.value, None, []
        for batch in batches:
            for doc_id, text, part, borrowed in zip(*[c.to_pylist() for c in batch.columns]):
                chain = filters(features(text.encode(), table))
                if held and held[2] == part:
                    out.append(_row(*held, text, chain, table))
                held = None if borrowed else (doc_id, text, part, chain)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, kinds)], names=names)
            out = []

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    near = neighbourhoods(docs, parts).withColumn("doc_id", F.col("doc_id").cast("long"))
    ordered = near.repartitionById(parts, F.col("part")).sortWithinPartitions(
        "part", "borrowed", F.col("doc_id").desc(), F.xxhash64("text"))
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")


def _row(doc_id, text: str, part: float, chain: np.ndarray, following: str, next_chain: np.ndarray, ranks: np.ndarray):
    half = len(text) // 2
    edited = (text[:len(text) - half] + following[:half]).encode()
    edited_chain = filters(features(edited, ranks))
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), digest_text(chain), digest_text(edited_chain),
            likeness(chain, edited_chain), likeness(chain, next_chain))
