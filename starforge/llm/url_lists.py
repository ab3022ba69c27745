"""URL filtering against dated domain lists, as they stood when a page was fetched.

Each list entry holds from its date until the next entry for the same domain.
A capture is judged by the entry that was active at its fetch time for the most
specific domain: its own host first, then the parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import stored
from starforge.operators.joins import join_on, spread_hot_keys


def host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port or final dot; NULL if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(found, F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """Validity of every entry: ``domain``, ``action``, ``valid_from``, ``valid_to`` (NULL: still valid).

    ``entries`` holds ``domain``, ``listed_at`` and ``action`` (``block`` or ``allow``). Of entries for one
    domain and time, ``block`` wins. Entries without a domain or time are left out.
    """
    entries = (entries.where("domain is not null and listed_at is not null")
               .groupBy(F.lower("domain").alias("domain"), "listed_at").agg(F.max("action").alias("action")))
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return entries.select("domain", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to"))


def web_host(url: Column) -> Column:
    """Lower-case host of an http or https URL, without user, port or one final dot; NULL for other URLs or if nothing is left."""
    authority = F.regexp_extract(url, r"^(?i:https?)://([^/?#]*)", 1)
    bare = F.regexp_replace(F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]+$", ""), r"\.$", "")
    return F.nullif(F.lower(bare), F.lit(""))


def domains_of(host: Column) -> Column:
    """A host and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def judge_by_lists(captures: DataFrame, lists: DataFrame) -> DataFrame:
    """Each capture with the verdict of the domain list that was in force when it was fetched.

    ``captures`` holds ``url`` and ``fetched_at``, ``lists`` holds ``domain``, ``published_at`` and ``verdict``. A list is
    all rows of one publication and replaces the one before. The longest listed domain that is the host or a parent of
    it decides; of several verdicts for it, the greatest. One row per row of ``captures``: ``url``, ``fetched_at``, ``host``,
    ``published_at``, ``domain`` and ``verdict``, NULL where there is no host, list or listed domain.
    """
    entries = (lists.groupBy("published_at", F.lower(F.btrim("domain", F.lit(" \t"))).alias("domain"))
               .agg(F.max("verdict").alias("verdict")).withColumn("found", F.col("domain")))
    dates = [r.published_at for r in lists.select("published_at").distinct().collect()]  # one for each list
    in_force = F.array_max(F.filter(F.array(*map(F.lit, dates)).cast("array<timestamp>"), lambda day: day <= F.col("fetched_at")))
    capture = ["url", "fetched_at", "host", "published_at", "copies"]
    distinct = stored(captures.groupBy("url", "fetched_at").agg(F.count("*").alias("copies"))
                      .select("*", web_host(F.col("url")).alias("host"), in_force.alias("published_at")), "captures")
    asked = distinct.withColumn("asked", F.explode_outer(domains_of(F.col("host"))))
    # Nearly every capture asks for one of a few top-level domains.
    on = {"published_at": "published_at", "asked": "domain"}
    asked, entries = spread_hot_keys(asked, entries, on)
    deciding = F.max(F.when(F.col("found").isNotNull(), F.struct(F.length("found"), "found", "verdict")))
    return (join_on(asked, entries, {**on, "_copy": "_copy"}, "left", null_safe=False).groupBy(*capture).agg(deciding.alias("entry"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*capture[:-1], F.col("entry.found").alias("domain"), "entry.verdict"))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture was blocked when it was fetched.

    ``captures`` holds ``page_id``, ``url`` and ``fetched_at``. One row per row, repeated ones too: those columns,
    ``domain`` and ``listed_at`` of the deciding entry (NULL without one) and ``blocked``. A capture without
    a host or fetch time matches nothing and is not blocked.
    """
    capture = ["page_id", "url", "fetched_at", "copies"]
    distinct = captures.groupBy(*capture[:3]).agg(F.count("*").alias("copies"))
    asked = distinct.select(*capture, F.explode_outer(
        F.when(F.col("url").isNotNull() & host(F.col("url")).isNotNull(), domains_of(host(F.col("url"))))).alias("asked"))
    # Nearly every capture asks for one of a few top-level domains.
    asked, known = spread_hot_keys(asked, intervals(entries), {"asked": "domain"})
    known = known.withColumnRenamed("_copy", "_part")
    active = ((F.col("asked") == F.col("domain")) & (F.col("_copy") == F.col("_part")) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    deciding = F.max(F.when(F.col("domain").isNotNull(), F.struct(F.length("domain"), "domain", "valid_from", "action")))
    return (asked.join(known, active, "left").groupBy(*capture).agg(deciding.alias("entry"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("page_id", "url", "fetched_at", "entry.domain", F.col("entry.valid_from").alias("listed_at"),
                    F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked")))
