"""Links between documents whose word shingles overlap, and the groups they form.

Texts with equal shingle sets count once. Two sets can only be similar enough
if they share one of their rarest shingles, so those bring candidates together.
Among candidates, shingles are hashed into groups, and a document's counts by
group are a point in a packed R-tree. The sum of the smaller coordinates bounds
the overlap of two documents, or of a document and a whole box, so most pairs
are ruled out without their sets. The sets of the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starforge.llm.components import connected
from starforge.llm.frames import disclose, enclose, stored
from starforge.llm.shingles import shingle_set

GROUPS = 256  # coordinates of a point
LEAF = 32  # points in a box of the tree
RARITY_SLOTS = 1 << 20
BUCKET_ROWS = 4096  # rows that one search for candidates holds
EXACT_SIZES, BAND = 48, 1.04  # set sizes below the first count singly, others in bands of this ratio
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 4_000_000, 1 << 14  # what one exact comparison holds
MIXING_ROUNDS = 3


class CountTree:
    """A packed R-tree over count vectors, with boxes of points of similar size."""

    def __init__(self, points: np.ndarray, percent: int):
        self.sizes, self.percent = points.sum(1).astype(np.int64), percent
        self.order = np.lexsort((points[:, 0], self.sizes))
        self.points = points[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.points, starts)
        self.smallest = self.sizes[self.order[starts]]

    def similar(self, point: np.ndarray) -> np.ndarray:
        """Points whose overlap with ``point`` may suffice, most similar first."""
        size = point.sum(dtype=np.int64)
        boxes = self._enough(np.minimum(self.corners, point).sum(1), size, self.smallest)
        inside = (np.flatnonzero(boxes)[:, None] * LEAF + np.arange(LEAF)).ravel()
        inside = inside[inside < len(self.order)]
        shared = np.minimum(self.points[inside], point).sum(1)
        sizes = self.sizes[self.order[inside]]
        found = self._enough(shared, size, sizes)
        best = np.argsort(-(shared[found] / (size + sizes[found] - shared[found])), kind="stable")
        return self.order[inside[found][best]]

    def _enough(self, shared, size, other):
        return shared.astype(np.int64) * (100 + self.percent) >= self.percent * (size + other)


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """Number of shingles in each of ``GROUPS`` hashed groups."""
    return np.bincount((shingles >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS).astype(np.uint32)


def forest(points: np.ndarray, roots: np.ndarray, percent: int,
           linked: Callable[[int, int], bool] = lambda i, j: True) -> Iterator[tuple[int, int]]:
    """Links that join the points' groups ``roots`` as far as possible.

    Points of one group need no further link, so most pairs of a dense group are never looked at.
    """
    tree, roots = CountTree(points, percent), roots.copy()
    for i in range(len(points)):
        near = tree.similar(points[i])
        while len(near := near[roots[near] != roots[i]]):
            j, near = near[0], near[1:]
            if linked(i, int(j)):
                yield i, int(j)
                roots[roots == roots[j]] = roots[i]


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each value of the first ``keys`` columns, which are sorted and numeric."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), batch.num_rows]
        if held and tuple(values[0]) != last:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(values[-1])
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in column.to_pylist()]


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def slot_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles fall into each of ``RARITY_SLOTS`` hashed slots, over all texts."""
    width = RARITY_SLOTS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(RARITY_SLOTS, np.uint32)
        for batch in batches:
            found = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            if found:
                slots = np.concatenate(found) % np.uint64(RARITY_SLOTS)
                seen += np.bincount(slots.astype(np.int64), minlength=RARITY_SLOTS).astype(np.uint32)
        yield pa.record_batch([pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in seen.reshape(64, width)])],
                              names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, 1):
            total = sum(_matrix(run.column(1), "u4"), np.zeros(width, np.int64))
            yield pa.record_batch([run.column(0).chunk(0)[:1], pa.array([total.tobytes()])], names=["block", "counts"])

    rows = (docs.mapInArrow(count, "block int, counts binary").repartition("block").sortWithinPartitions("block")
            .mapInArrow(add, "block int, counts binary").collect())
    counts = np.zeros((64, width), np.int64)
    for r in rows:
        counts[r.block] = np.frombuffer(r.counts, "i8")
    return counts.ravel()


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """What is needed of every text to find candidates.

    ``doc_id``, ``n_shingles``, ``set_key`` (a hash of the shingle set, NULL if empty), ``rare`` (its rarest
    shingles, of which every similar set has one among its own) and ``point`` (its count vector).
    """
    rarity = docs.sparkSession.sparkContext.broadcast(slot_counts(docs, words))

    def rarest(found: np.ndarray) -> np.ndarray:
        # A similar set holds at least `percent` of the shingles, so it has one of the others plus one.
        prefix = len(found) + (-percent * len(found)) // 100 + 1
        counts = rarity.value[(found % np.uint64(RARITY_SLOTS)).astype(np.int64)]
        return found[np.argsort(counts, kind="stable")[:prefix]].view(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([rarest(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                pa.array([count_vector(s).tobytes() for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_key", "rare", "point"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, rare array<long>, point binary")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets, ids and points of the sorted rows, never cut within a bucket."""
    kept: list[tuple] = []
    for batch in batches:
        rows = (batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                np.frombuffer(b"".join(batch.column(2).to_pylist()), "u4").reshape(-1, GROUPS))
        kept.append(rows)
        if len(rows[0]) and rows[0][-1] != kept[0][0][0]:
            joined = [np.concatenate(x) for x in zip(*kept)]
            cut = np.searchsorted(joined[0], joined[0][-1])
            yield tuple(x[:cut] for x in joined)
            kept = [tuple(x[cut:] for x in joined)]
    if kept:
        yield tuple(np.concatenate(x) for x in zip(*kept))


def _counted(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` whose ``token`` others have too, with the number of its ``members``."""
    return stored(rows.withColumn("members", F.count("*").over(Window.partitionBy("token"))).where("members > 1"), name)


def by_size(shared: DataFrame, percent: int) -> DataFrame:
    """``shared`` with a token for each size that a similar set may have.

    The rarest shingles among which two similar sets must meet are fewer the closer their
    sizes are: ``n`` less the overlap that both sizes need, plus one. So a document keeps a shingle only for
    the sizes of partners for which its ``place`` by rarity is early enough, and pages made from one template, which
    differ in more than that, no longer meet at all.
    """
    def band(size: Column) -> Column:
        return F.when(size < EXACT_SIZES, size).otherwise(
            EXACT_SIZES + F.floor(F.log(size / EXACT_SIZES) / float(np.log(BAND)))).cast("long")

    def smallest(band: Column) -> Column:
        return F.when(band < EXACT_SIZES, band).otherwise(F.floor(EXACT_SIZES * F.pow(F.lit(BAND), band - EXACT_SIZES)))

    least, most = F.ceil(F.col("n") * percent / 100), F.floor(F.col("n") * 100 / percent)
    partners = shared.withColumn("partner", F.explode(F.sequence(band(least), band(most))))
    overlap = F.ceil(percent * (F.col("n") + F.greatest(smallest(F.col("partner")), least)) / (100 + percent))
    keyed = (partners.where(F.col("place") <= F.col("n") - overlap).withColumn("own", band(F.col("n")))
             .withColumn("token", F.xxhash64("token", F.least("own", "partner"), F.greatest("own", "partner"))))
    same = Window.partitionBy("token")  # documents of one size only meet under the token for two of that size
    met = keyed.withColumn("both", (F.col("own") == F.col("partner")) | (F.min("own").over(same) < F.max("own").over(same)))
    return met.where("both").select("token", "doc_id")


def candidate_groups(classes: DataFrame, percent: int) -> DataFrame:
    """Groups that hold all links between documents: ``node``, ``root``.

    ``classes`` holds ``first_id``, ``n_shingles``, ``rare`` and ``point`` of every distinct shingle set.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, ids, points in _whole_buckets(batches):
            starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1))
            sizes = np.diff(starts, append=len(buckets))
            two = starts[sizes == 2]  # most buckets hold a single pair
            shared, both = np.minimum(points[two], points[two + 1]).sum(1), (points[two].sum(1) + points[two + 1].sum(1))
            two = two[shared.astype(np.int64) * (100 + percent) >= both.astype(np.int64) * percent]
            pairs = list(zip(ids[two].tolist(), ids[two + 1].tolist()))
            for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                own = ids[at:at + n]
                pairs += [(int(own[i]), int(own[j])) for i, j in forest(points[at:at + n], np.arange(n), percent)]
            yield _edges(pairs)

    shared = _counted(classes.select(F.posexplode("rare").alias("place", "token"), F.col("first_id").alias("doc_id"),
                                     F.col("n_shingles").alias("n")), "shared")
    crowded = _counted(by_size(shared.where(F.col("members") > BUCKET_ROWS), percent), "shared-by-size")
    # Similar documents share many rare shingles; the same members are looked at once.
    members = (shared.select(*crowded.columns).union(crowded).where(F.col("members") <= BUCKET_ROWS).groupBy("token")
               .agg(F.sort_array(F.collect_set("doc_id")).alias("ids")).select("ids").distinct())
    near = (members.select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("first_id"))
            .join(classes.select("first_id", "point"), "first_id").select("bucket", "first_id", "point")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long"))
    # The members of a bucket that is still larger stay together unseen; the exact comparison splits them.
    crowded = crowded.where(F.col("members") > BUCKET_ROWS)
    heads = crowded.groupBy("token").agg(F.min("doc_id").alias("b"))
    return connected(near.union(crowded.join(heads, "token").select("doc_id", "b")))


def exact_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one candidate group, enough to connect all that are linked: ``a``, ``b``."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("root"), batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([s.tobytes() for s in sets], pa.binary())],
                                  names=["root", "doc_id", "n", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, 2):
            ids, roots = run.column("doc_id").to_numpy(), run.column("own").to_numpy()
            sets = _matrix(run.column("shingles"), "u8")

            def linked(i: int, j: int) -> bool:
                small, large = sorted((sets[i], sets[j]), key=len)
                both = len(small) + len(large)
                shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                return 100 * shared >= percent * (both - shared)

            points = np.stack([count_vector(s) for s in sets])
            yield _edges([(int(ids[i]), int(ids[j])) for i, j in forest(points, roots, percent, linked)])

    def links(rows: DataFrame) -> DataFrame:
        return (rows.select("root", "block", "doc_id", "own", "shingles").repartition("root", "block")
                .sortWithinPartitions("root", "block").mapInArrow(compare, "a long, b long"))

    members = docs.join(groups.withColumnRenamed("node", "doc_id"), "doc_id").select("root", "doc_id", "text")
    sets = stored(members.mapInArrow(shingled, "root long, doc_id long, n long, shingles binary"), "shingles")
    blocks = stored(sets.groupBy("root").agg(F.ceil(F.greatest(
        F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks")), "blocks")
    sets = sets.join(blocks, "root")
    small = sets.where("blocks <= 1").withColumns({"block": F.lit(0), "own": F.col("doc_id")})
    found = stored(links(small), "links")
    large = sets.where("blocks > 1")
    if blocks.where("blocks > 1").isEmpty():
        return found
    # Groups too large for one task: random blocks, mixed anew each round, soon leave one component and a few outsiders.
    for seed in range(MIXING_ROUNDS):
        own = _with_component(large, found)
        mixed = own.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks"))
        found = stored(found.union(links(mixed)), "links")
    # The outsiders meet every block, block by block.
    own = stored(_with_component(large, found), "own")
    sizes = own.groupBy("root", "own").agg(F.count("*").alias("rows"))
    main = sizes.groupBy("root").agg(F.max_by("own", F.struct("rows", "own")).alias("main"))
    own = own.join(main, "root").withColumn("slot", F.pmod(F.xxhash64("doc_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    outside = stored(own.where("own <> main"), "outside")
    slots = outside.groupBy("root").agg(F.collect_set("slot").alias("slots"))
    meeting = (outside.withColumn("other", every).union(own.join(slots, "root").withColumn("other", F.col("slot"))
               .withColumn("slot", F.explode("slots")).drop("slots")))
    pairs = (meeting.withColumn("block", F.col("slot") * F.col("blocks") + F.col("other"))
             .dropDuplicates(["root", "block", "doc_id"]))
    return stored(found.union(links(pairs)), "links")


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with ``own``, the component of each document under the links found so far."""
    roots = connected(links).select(F.col("node").alias("doc_id"), F.col("root").alias("own"))
    return rows.join(roots, "doc_id", "left").withColumn("own", F.coalesce("own", "doc_id"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of runs of ``words`` words have a
    Jaccard similarity of at least ``percent``/100. ``component_id`` is the
    smallest id reachable by links. ``docs`` holds an integer ``doc_id`` and
    ``text``. A text with fewer words is one run; a NULL text or one without
    words has no shingles and no links. Rows with a NULL id have a NULL
    component; rows that repeat an id are each judged by their own text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(sketches(docs, words, percent), "sketches")
    # One document stands for all that have the same set.
    classes = stored(sets.where("set_key is not null and doc_id is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                          *[F.first(c).alias(c) for c in ("n_shingles", "rare", "point")]), "classes")
    groups = stored(candidate_groups(classes, percent), "groups")
    roots = connected(exact_links(docs, groups, words, percent))
    found = stored(classes.join(roots, F.col("first_id") == F.col("node"), "left").where("copies > 1 or root is not null")
                   .select("set_key", F.coalesce("root", "first_id").alias("root")), "found")
    return (sets.join(found, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when only the smallest id of each group does; columns as in ``docs``."""
    inner, names = enclose(docs)
    doc_id = names["doc_id"]
    groups = similar_groups(inner.select(F.col(doc_id).alias("doc_id"), F.col(names["text"]).alias("text")), words, percent)
    extra = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return disclose(inner.join(extra, doc_id, "left_anti"), names)
