"""Exact deduplication by progressive refinement.

Rows are grouped by the length of their normalised text, then by a hash of its
beginning, then by its full SHA-256. Each step looks only at the rows that
still share a group with another, so full texts are hashed for those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import SPACE, disclose, enclose, stored

PREFIX = 256


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text in lower-case hex."""
    return F.sha2(normalised(text), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of two or more rows with equal texts: ``text_sha256``, ``keep_id``, ``group_size``, ``keepers``.

    ``docs`` holds ``doc_id`` and ``text``. ``keep_id`` is the smallest id (NULL
    only if all are) and ``keepers`` the number of rows that have it.
    """
    norm = normalised(F.col("text"))
    shaped = docs.select("doc_id", "text", F.length(norm).alias("chars"),
                         F.xxhash64(F.substring(norm, 1, PREFIX)).alias("prefix"))
    shapes = stored(shaped.groupBy("chars", "prefix").agg(F.count("*").alias("rows")), "dedup-shapes")
    shared_lengths = shapes.groupBy("chars").agg(F.sum("rows").alias("rows")).where("rows > 1").select("chars")
    suspects = stored(shapes.where("rows > 1").join(shared_lengths, "chars", "left_semi").drop("rows"), "dedup-suspects")
    return (shaped.join(suspects, ["chars", "prefix"], "left_semi")
            .select("doc_id", text_hash(F.col("text")).alias("text_sha256"))
            .groupBy("text_sha256", "doc_id").agg(F.count("*").alias("rows"))
            .groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"),
                                        F.min_by("rows", "doc_id").alias("keepers"))
            .where("group_size > 1"))


def duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of rows with equal texts, the one with the smallest id stays. Rows that
    repeat that id and the text are all reported as kept.
    """
    groups = stored(duplicate_groups(docs), "dedup-groups")
    return (docs.select("doc_id", text_hash(F.col("text")).alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with their columns."""
    inner, names = enclose(docs)
    doc_id, text = F.col(names["doc_id"]), F.col(names["text"])
    groups = stored(duplicate_groups(inner.select(doc_id.alias("doc_id"), text.alias("text"))), "dedup-groups")
    marked = inner.withColumn("text_sha256", text_hash(text)).join(groups, "text_sha256", "left")
    stay = marked.where(F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(doc_id))
    if groups.where("keepers > 1").isEmpty():
        return disclose(stay, names)
    repeated = F.coalesce("keepers", F.lit(1)) > 1
    return disclose(stay.where(~repeated), names).unionByName(
        disclose(stay.where(repeated).dropDuplicates(["text_sha256"]), names))
