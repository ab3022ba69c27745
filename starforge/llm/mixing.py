"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again and again up to a
number of passes. A document's virtual finish time is the number of words its
source has sent by then, divided by the source's weight. Serving documents in
the order of these times gives every source words in proportion to its weight
until the source runs dry, and the others share what it leaves. The mix ends
when the served words reach the total budget. Every further pass of a document
has a finish time of its own, so its copies lie far apart in the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import SPACE, disclose, enclose, stored, word_count

SLICES = 4096  # ranges of the shuffled order that one source is cut into


def cycled_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, ... by position, which starts at 0."""
    return (position % 3 + 1).cast("double")


def source_shares(sizes: DataFrame, passes: int, weight=cycled_weights) -> DataFrame:
    """Weight and target of every source, from ``source`` and ``source_size``.

    There is one row per named source, so one task can hold them. The budget is
    all words. A target stops at ``passes`` times its source's words; the excess
    is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.col("source_size") * passes
    # Sources fill up in the order of words per weight. `level` is the words per
    # weight of those still open, if all sources before this one are full.
    filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(full).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    return (sizes.withColumn("weight", weight(F.row_number().over(by_name) - 1))
            .withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= full)
            .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy()))
            .withColumn("target", F.least(full.cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def schedule(docs: DataFrame, passes: int = 3, seed: int = 7) -> DataFrame:
    """Add to each row its ``size`` in words, its source's ``source_size`` and ``target``, the virtual
    ``finish_time`` of its first pass, and its ``copies``: the ``words`` and ``finish_time`` of every pass
    that the total budget reaches.

    ``docs`` comes from ``enclose`` with ``doc_id``, ``source`` and ``size`` added. The order within a
    source is a hash of the id, so reruns agree; equal rows are interchangeable. A NULL source is a
    source of its own, the last by name. Rows of size 0 are kept and nothing is taken from them.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    docs = (docs.withColumn("order", order).withColumn("slice", F.pmod(F.shiftright("order", 20), F.lit(SLICES)))
            .withColumn("named", F.col("source").isNotNull()).withColumn("name", F.coalesce("source", F.lit(""))))
    slices = stored(docs.groupBy("named", "name", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    sizes = slices.groupBy("named", "name").agg(F.sum("slice_size").alias("source_size"))
    shares = source_shares(sizes.select(F.when(F.col("named"), F.col("name")).alias("source"), "source_size"), passes)
    shares = shares.select(F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name"),
                           "source_size", "weight", "target")
    by_slice = Window.partitionBy("named", "name").orderBy("slice")
    starts = stored(slices.withColumn("slice_start", F.sum("slice_size").over(by_slice) - F.col("slice_size"))
                    .drop("slice_size").join(shares, ["named", "name"]), "mix-starts")
    in_slice = (Window.partitionBy("named", "name", "slice").orderBy("order", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, 0))
    sent = F.col("slice_start") + F.sum("size").over(in_slice)
    copies = []
    for k in range(passes):
        begun = F.col("sent") - F.col("size") + F.col("source_size") * k
        words = F.least(F.col("size"), F.floor("target") - begun).cast("long")
        copies.append(F.struct(words.alias("words"), ((begun + words) / F.col("weight")).alias("finish_time")))
    return (docs.join(starts, ["named", "name", "slice"]).withColumn("sent", sent)
            .withColumn("copies", F.filter(F.array(*copies), lambda c: c["words"] > 0))
            .withColumn("finish_time", F.col("sent") / F.col("weight"))
            .drop("order", "slice", "named", "name", "slice_start", "sent", "weight"))


def mix_report(docs: DataFrame, passes: int = 3) -> DataFrame:
    """What the mix takes from each document, in the order in which it serves them.

    ``docs`` holds ``doc_id``, ``text`` and ``source``. One row per row:
    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``finish_time``.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return (schedule(sized, passes)
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "finish_time")
            .orderBy("finish_time", "doc_id"))


def mix(docs: DataFrame, passes: int = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, by finish time.

    The columns are those of ``docs``. The last document of a source is cut
    after the words that still belong to the budget. Documents without words
    take no part in the mix.
    """
    inner, names = enclose(docs)
    text = F.col(names["text"])
    sized = inner.withColumns({"doc_id": F.col(names["doc_id"]), "source": F.col(names["source"]), "size": word_count(text)})
    served = schedule(sized, passes).drop("finish_time").select("*", F.inline("copies")).orderBy("finish_time", "doc_id")
    kept = F.when(F.col("words") < F.col("size"), first_words(text, F.col("words"))).otherwise(text)
    return disclose(served.withColumn(names["text"], kept), names)


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its given number of words, without the white space after it."""
    trimmed = F.regexp_replace(text, f"^{SPACE}", "")
    rest = F.element_at(F.split(trimmed, SPACE, (words + 1).cast("int")), -1)
    return F.regexp_replace(F.substring(trimmed, F.lit(1), F.length(trimmed) - F.length(rest)), f"{SPACE}$", "")
