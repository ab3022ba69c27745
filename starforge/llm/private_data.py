"""Finding personal data, and the terms that give it away.

Addresses and numbers are found by their form. The corpus then tells which words
reveal them: a term that stands near one of these values in several texts and is
seldom seen without it carries most of the information that the value itself
holds. Such terms are marked wherever they occur. Everything here is a column
expression, an aggregate or a join, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import enclose, stored

KINDS = ["email", "ip", "card", "phone", "term"]
# A match begins at the start of its run of characters or where the last one ended. Runs never give
# characters back, so the time stays proportional to the text and repeated groups need no stack.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Terms are runs of ASCII letters and of all characters beyond ASCII.
LETTER, OTHERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPAN = "array<struct<start:int,kind:int,end:int,value:string,near:string>>"
NEARBY = 64  # characters on each side of a value whose terms may reveal it
CHUNK = 64  # lengths that a running sum adds up at a time


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda so_far, n: so_far + n)


def highest(numbers: Column) -> Column:
    return F.coalesce(F.array_max(numbers), F.lit(0))


def running(numbers: Column, fold: Callable[[Column], Column]) -> Column:
    """``fold`` (``total`` or ``highest``) of each entry and all before it, by way of the results of whole chunks."""
    def extend(chunks: Column) -> Column:
        before = F.transform(chunks, lambda _, i: fold(F.slice(chunks, F.lit(1), i)))
        return bound(before, lambda b: F.transform(numbers, lambda _, i: fold(F.array(
            F.get(b, F.floor(i / CHUNK).cast("int")), fold(F.slice(numbers, i - i % CHUNK + 1, i % CHUNK + 1))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(CHUNK))
    return bound(F.transform(starts, lambda at: fold(F.slice(numbers, at, F.lit(CHUNK)))), extend)


def matches(text: Column, pattern: Column, kind: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of all matches of ``pattern`` whose value is ``valid``, each with the text around it."""
    def locate(found: Column) -> Column:
        hits, gaps = found["hits"], found["gaps"]
        steps = F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.length(hit))
        return bound(steps, lambda s: bound(running(s, total), lambda ends: F.transform(hits, lambda hit, i: F.struct(
            (F.get(ends, i) - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            F.get(ends, i).alias("end"), hit.alias("value"), F.concat_ws(
                " ", F.regexp_replace(F.substring(F.get(gaps, i), -NEARBY, NEARBY), f"^{LETTER}+", ""),
                F.regexp_replace(F.substring(F.get(gaps, i + 1), 1, NEARBY), f"{LETTER}+$", "")).alias("near")))))

    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = bound(hits, lambda h: F.when(F.size(h) > 0, bound(
        F.struct(h.alias("hits"), F.split(text, pattern, -1).alias("gaps")), locate)))
    return F.filter(F.coalesce(spans.cast(SPAN), F.array().cast(SPAN)), lambda span: valid(span["value"]))


def digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def passes_luhn(value: Column) -> Column:
    """12 to 19 digits whose sum is a multiple of 10 when every second one from the right is doubled, less 9 above 9."""
    def check(number: Column) -> Column:
        doubled = F.translate(number, "0123456789", "0246813579")
        digit = lambda i: F.when(i % 2 == 0, F.substring(doubled, i, 1)).otherwise(F.substring(number, i, 1)).cast("int")
        return total(F.transform(F.sequence(F.lit(1), F.length(number)), digit)) % 10 == 0

    return bound(F.reverse(digits(value)), lambda n: F.when(F.length(n).between(12, 19), check(n)).otherwise(False))


def by_form(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers, by start and then kind."""
    found = [matches(text, F.lit(EMAIL), "email", lambda value: F.lit(True)), matches(text, F.lit(IP), "ip", is_address),
             matches(text, F.lit(CARD), "card", passes_luhn),
             matches(text, F.lit(PHONE), "phone", lambda value: F.length(digits(value)).between(9, 15))]
    return F.array_sort(F.concat(*found))


def terms(text: Column) -> Column:
    """Distinct terms of a text in lower case (ASCII letters only)."""
    return F.array_remove(F.array_distinct(F.split(F.translate(text, UPPER, LOWER), OTHERS)), "")


def revealing_terms(docs: DataFrame, disclosure: float, least: int) -> DataFrame:
    """The terms (column ``term``) of ``docs.text`` that reveal a value found by its form; see ``find``."""
    # The empty term stands for the value itself.
    around = F.flatten(F.transform(by_form(F.col("text")), lambda span: F.transform(
        F.concat(F.array(F.lit("")), terms(span["near"])), lambda term: F.struct(F.lower(span["value"]).alias("value"), term.alias("term")))))
    together = (docs.select(F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(around)).alias("pair"))
                .groupBy("pair.value", "pair.term", "copy").agg(F.count("*").alias("n"))
                .groupBy("value", "term").agg(F.sum("n").alias("both"), F.count("*").alias("texts")).where(F.col("texts") >= least))
    together = stored(together, "private-together")
    values = together.where("term = ''").select("value", F.col("both").alias("holders"))
    seen = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("seen"))
    rows = docs.count()
    shared = F.log(F.col("both") * rows / F.col("holders") / F.col("seen"))
    return (together.where("term != ''").join(values, "value").join(seen, "term")
            .where((F.col("holders") < rows) & (2 * F.col("both") >= F.col("seen")))
            .where(shared >= disclosure * F.log(rows / F.col("holders"))).select("term").distinct())


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span, or stretch of overlapping spans, replaced by the kind of the first in brackets."""
    def replace(ends: Column) -> Column:
        before = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
        label = lambda span: F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), span["kind"]), F.lit("]"))
        pieces = F.transform(spans, lambda span, i: F.when(span["start"] >= before(i), F.concat(
            F.substring(text, before(i) + 1, span["start"] - before(i)), label(span))).otherwise(""))
        return F.concat(F.array_join(pieces, ""), F.substring(text, before(F.size(ends)) + 1, F.length(text)))

    return bound(running(F.transform(spans, lambda span: span["end"]), highest), replace)


def find(docs: DataFrame, disclosure: float = 0.95, least: int = 5) -> DataFrame:
    """Personal data in every text, with a masked version: the columns of ``docs``, ``spans`` and ``masked``.

    ``spans`` holds (start, kind, end) in characters from 0, ``kind`` being a place in
    ``KINDS``, sorted by start and kind; a span ends before ``end``. A term is marked if it
    stands near some value in ``least`` or more different texts, at least half of the documents with
    the term are such, and the term conveys the share ``disclosure`` or more of the value's
    information: log(p(both) / p(term) / p(value)) against log(1 / p(value)), over all documents.

    A NULL text counts as empty and has no spans. Copies count each in the probabilities but once
    as different texts. Columns of ``docs`` named ``spans`` or ``masked`` are replaced.
    """
    inner, names = enclose(docs)
    text = F.coalesce(F.col(names["text"]), F.lit(""))
    texts = inner.select(text.alias("text"))
    telling = stored(revealing_terms(texts, disclosure, least), "private-terms")
    holders = (texts.select(F.xxhash64("text").alias("copy"), F.explode(terms(F.col("text"))).alias("term"))
               .join(telling, "term", "left_semi").groupBy("copy").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{LETTER})"))
    holders = stored(holders.select("copy", pattern.alias("pattern")), "private-holders")
    marked = inner.withColumn("copy", F.xxhash64(text)).join(holders, "copy", "left")
    by_term = F.when(F.col("pattern").isNotNull(), matches(F.translate(text, UPPER, LOWER), F.col("pattern"), "term", lambda _: F.lit(True)))
    found = F.concat(by_form(text), F.coalesce(by_term, F.array().cast(SPAN)))
    plain = F.transform(F.array_sort(found), lambda span: F.struct(span["start"], span["kind"], span["end"]))
    kept = {name: column for name, column in names.items() if name not in ("spans", "masked")}
    spanned = marked.withColumn("spans", plain)
    return spanned.select(*[F.col(column).alias(name) for name, column in kept.items()], "spans",
                          mask(text, F.col("spans")).alias("masked"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of values of each form, a hash of their spans, and all spans as text, terms included."""
    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    formed = F.filter("spans", lambda span: span["kind"] < KINDS.index("term"))
    counts = [number(kind) for kind in KINDS[:-1]]
    return find(docs.select("doc_id", "text")).select("doc_id", *counts, F.sha2(listed(formed), 256).alias("base_sha256"),
                                                      listed(F.col("spans")).alias("spans"))
