"""Token ids of a corpus as compressed byte planes.

A written corpus is a folder of Parquet files whose rows are self-contained
chunks of whole documents, in document order. A chunk's ids are cut into
blocks of fixed size. Each block is transposed, so that all low bytes stand
together, then all high bytes; every such plane is compressed by zstandard.
The other columns are the chunk index: which documents the chunk holds, how
many ids each has, where the chunk starts, and the size of each plane.

Spark's own committer writes the files, so a lost or repeated task leaves
neither gaps nor copies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.encoding import id_encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CHUNK_SCHEMA = ("part int, chunk int, first_id long, n_ids long, id_bytes int, doc_ids array<long>, "
                "doc_lengths array<long>, plane_sizes array<int>, planes binary")
_ARROW = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                    ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_lengths", pa.list_(pa.int64())), ("plane_sizes", pa.list_(pa.int32())),
                    ("planes", pa.binary())])


def to_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """The compressed byte planes of each block of ``ids``, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    width = ids.dtype.itemsize
    return [pack(np.ascontiguousarray(plane).tobytes())
            for at in range(0, len(ids), block_ids)
            for plane in ids[at:at + block_ids].view(np.uint8).reshape(-1, width).T]


def from_planes(planes: list[bytes], id_bytes: int) -> np.ndarray:
    """The ids whose planes ``to_planes`` wrote."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[at:at + id_bytes]], axis=1).ravel()
              for at in range(0, len(planes), id_bytes)]
    return np.concatenate(blocks).view(f"<u{id_bytes}") if blocks else np.empty(0, f"<u{id_bytes}")


def write_ids(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id`` to each document and write all ids to ``path``.

    Documents lie in ascending ``doc_id`` order, NULL first; rows that repeat an
    id are all written. A NULL or empty text holds the end id alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = id_encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype)
        names, parts, held, chunk, first = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            planes = to_planes(np.concatenate(parts))
            lengths = [len(x) + 1 for x in parts[::2]]
            row = [part, chunk, first, held, end.itemsize, names, lengths, [len(p) for p in planes], b"".join(planes)]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _ARROW)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text)
                names.append(doc_id)
                parts += [ids, end]
                held += len(ids) + 1
                if held >= CHUNK_IDS:
                    yield close()
                    first += held
                    names, parts, held, chunk = [], [], 0, chunk + 1
        if names:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(encode, CHUNK_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_ids(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and its ids.

    The ids come as an array ``ids``; with ``digest``, as their CRC-32
    ``ids_crc32`` over little-endian unsigned 32-bit integers instead.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row per written part, which is a task of the writing job.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    starts = parts.select("part", before.alias("part_start"))
    last, kind = ("ids_crc32", pa.int64()) if digest else ("ids", pa.list_(pa.int64()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                at = np.cumsum([0, *r["plane_sizes"]])
                ids = from_planes([r["planes"][a:b] for a, b in zip(at, at[1:])], r["id_bytes"]).astype("<u4")
                ends = np.cumsum(r["doc_lengths"])
                begins = ends - r["doc_lengths"]
                own = [ids[a:b] for a, b in zip(begins, ends)]
                yield pa.record_batch([
                    pa.array(r["doc_ids"], pa.int64()), pa.array(begins + (r["part_start"] + r["first_id"]), pa.int64()),
                    pa.array(r["doc_lengths"], pa.int64()),
                    pa.array([zlib.crc32(x) for x in own] if digest else own, kind),
                ], names=["doc_id", "start", "n_tokens", last])

    return chunks.join(F.broadcast(starts), "part").mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, {last} {'long' if digest else 'array<long>'}")
