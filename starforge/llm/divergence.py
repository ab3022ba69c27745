"""How the words of each source differ from those of the other sources of its language.

Term counts become run-length columns. The vocabulary of a language is ordered so
that terms with equal counts lie together, and each source's column is then a few
runs of equal shares. Two columns are compared run by run: wherever a run of either
ends, a stretch of constant difference ends, and it counts its length times.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import stored

# Terms are runs of ASCII letters and of all characters beyond ASCII; only ASCII letters are lower-cased.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
HELD = 1 << 18  # distinct terms that a task holds before it passes their counts on
SCALE, PRIOR = 1_000_000_000, 5  # shares are in billionths; each term counts this often in addition
LEADERS = 8  # largest sources of a language whose counts order its vocabulary
TILE = 64  # sources of one side that a task compares
BLOCK_BITS = 14  # a task compares 2**14 terms of the order at a time


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term and ``documents`` with it, by ``lang`` and ``source``.

    The empty term stands for the group itself, also where it has no terms.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, spread, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for text, *group in zip(*(column.to_pylist() for column in batch.columns)):
                found, group = text.encode().translate(TERM_BYTES).split(), tuple(group)
                held -= len(counts[group])
                counts[group].update(found)
                spread[group].update(set(found))
                held += len(counts[group])
                if held >= HELD:
                    yield from rows(counts, spread)
                    counts, spread, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, spread)

    def rows(counts: dict[tuple, Counter], spread: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            names = [pa.array([value] * (len(found) + 1), pa.string()) for value in (lang, source)]
            yield pa.record_batch(
                [*names, pa.array([b"", *found], pa.binary()).cast(pa.string()), pa.array([0, *found.values()], pa.int64()),
                 pa.array([0, *map(spread[lang, source].__getitem__, found)], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return (named.mapInArrow(tally, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(n: Column, size: str, terms: str) -> Column:
    """Smoothed share in billionths, plus 1, of a term with ``n`` of ``size`` occurrences of ``terms`` terms."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(20,0)")
    return F.call_function("div", part, (F.col(size) + PRIOR * F.col(terms)).cast("decimal(20,0)")) + 1


def vocabulary(counts: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Terms in ``least`` documents of a language or more, with their ``total`` and their ``block`` and ``place`` in the order."""
    led = counts.where("term != ''").join(groups.where(F.col("rank") < LEADERS), ["lang", "source"], "left")
    leading = [F.coalesce(F.max(F.when(F.col("rank") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(LEADERS)]
    kept = (led.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"), *leading)
            .where(F.col("documents") >= least))
    order = ["lang", *[f"n{i}" for i in range(LEADERS)], "total", "term"]
    number = F.monotonically_increasing_id()
    return (kept.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("lang", "term", "total", F.shiftright(number, BLOCK_BITS).alias("block"),
                    number.bitwiseAND((1 << BLOCK_BITS) - 1).alias("place")))


def run_lengths(place: np.ndarray, length: np.ndarray, p: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and share of each run of a source's column; the row with a length gives the share of the terms it lacks."""
    whole = length >= 0
    column = np.full(length[whole][0], p[whole][0])
    column[place[~whole] - first] = p[~whole]
    begin = np.flatnonzero(np.diff(column, prepend=-1))
    return begin, column[begin]


def difference(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of absolute differences of two run-length columns of ``length`` terms."""
    cuts = np.union1d(one[0], other[0])
    here, there = (shares[np.searchsorted(begin, cuts, "right") - 1] for begin, shares in (one, other))
    return int((np.abs(here - there) * np.diff(cuts, append=length)).sum())


def compare_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Differences over one block of terms between the sources of two tiles (or within one)."""
    lang, _, low, high = key
    rank, tile, place, length, p = (rows.sort_by("rank")[c].to_numpy() for c in ("rank", "tile", "place", "length", "p"))
    size, first = length.max(), place[length.argmax()]
    starts = np.flatnonzero(np.diff(rank, prepend=-1))
    columns = [run_lengths(place[a:b], length[a:b], p[a:b], first) for a, b in zip(starts, [*starts[1:], len(rank)])]
    ranks, tiles = rank[starts], tile[starts]
    pairs = [(i, j) for i in range(len(ranks)) for j in range(i + 1, len(ranks))
             if low == high or tiles[i] != tiles[j]]
    return pa.table({"lang": pa.array([lang.as_py()] * len(pairs), pa.string()),
                     "one": pa.array([ranks[i] for i, _ in pairs], pa.int32()),
                     "other": pa.array([ranks[j] for _, j in pairs], pa.int32()),
                     "value": pa.array([difference(columns[i], columns[j], size) for i, j in pairs], pa.int64())})


def pair_differences(kept: DataFrame, groups: DataFrame, words: DataFrame) -> DataFrame:
    """``value`` for each ordered pair of sources (``source``, ``item``) of a language, 0 where it keeps no term."""
    blocks = words.groupBy("lang", "block").agg(F.min("place").alias("place"), F.count("*").alias("length"))
    tiles = groups.groupBy("lang").agg(F.floor(F.max("rank") / TILE).alias("last_tile"))
    absent = groups.join(blocks, "lang", "left").select(
        "lang", "rank", F.coalesce("block", F.lit(-1)).alias("block"), F.coalesce("place", F.lit(0)).alias("place"),
        F.coalesce("length", F.lit(0)).alias("length"),
        F.when(F.col("terms") > 0, share(F.lit(0), "size", "terms")).otherwise(0).alias("p"))
    present = kept.select("lang", "rank", "block", "place", F.lit(-1).cast("long").alias("length"), "p")
    placed = (absent.unionByName(present).join(tiles, "lang").withColumn("tile", F.floor(F.col("rank") / TILE))
              .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), "last_tile")))
              .withColumn("low", F.least("tile", "against")).withColumn("high", F.greatest("tile", "against")))
    sums = (placed.groupBy("lang", "block", "low", "high")
            .applyInArrow(compare_block, "lang string, one int, other int, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    both = sums.unionByName(sums.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value"))
    names = groups.select("lang", F.col("rank").alias("one"), "source")
    items = groups.select("lang", F.col("rank").alias("other"), F.col("source").alias("item"))
    return both.join(names, ["lang", "one"]).join(items, ["lang", "other"]).select("lang", "source", "item", "value")


def audit(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the whole language.

    ``docs`` holds ``text``, ``lang`` and ``source``, NULL counting as ''; other columns
    are ignored and repeated rows count each. A language keeps the terms found in
    ``least`` or more of its documents. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank`` (largest value first, then by item). Part ``pair`` has the summed difference of
    shares from every other source; part ``term`` the ``top`` terms that the source uses more
    than its language. Without documents there are no rows.
    """
    counts = stored(term_counts(docs), "divergence-counts")
    by_size = Window.partitionBy("lang").orderBy(F.desc("n"), "source")
    ranked = (counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
              .select("lang", "source", (F.row_number().over(by_size) - 1).alias("rank")))
    words = stored(vocabulary(counts, ranked, least), "divergence-vocabulary")
    kept = stored(counts.drop("documents").join(words, ["lang", "term"]), "divergence-kept")
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = stored(ranked.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                    .fillna(0, ["size", "terms", "lang_size"]), "divergence-groups")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), "size", "terms"))

    pairs = pair_differences(shares, groups, words)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.select("lang", "source", F.col("term").alias("item"),
                             (F.col("p") - share(F.col("total"), "lang_size", "terms")).alias("value")).where("value > 0")
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(telling.withColumn("part", F.lit("term")).select(*columns)))
