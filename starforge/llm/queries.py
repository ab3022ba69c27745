"""Ready-made corpus jobs ``job(spark, tables_dir)`` over a folder of source tables.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import digests, divergence, exact_dedup, id_files, jaccard_join, language, mixing, packing
from starforge.llm import private_data, token_counts, url_lists, weak_labels, whitening
from starforge.llm.frames import documents
from starforge.session import apply_session_settings, new_work_dir


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to source weights 1, 2, 3, ..., each at most three times."""
    return mixing.mix_report(documents(spark, tables_dir), passes=3)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.token_counts(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into windows of 4,096 token ids; id 2 ends each document."""
    return packing.pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=2, window=4096)


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as byte planes and report each document from the files."""
    path = f"{new_work_dir(spark, 'token-ids')}/ids"
    id_files.write_ids(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0, path=path)
    return id_files.read_ids(spark, path, digest=True)


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id that has the same text."""
    return exact_dedup.duplicates(documents(spark, tables_dir))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the ids that are not held out."""
    docs = documents(spark, tables_dir)
    found = language.identify(docs, language.learn(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document and of an edited version, and their likeness."""
    return digests.fingerprints(documents(spark, tables_dir))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over four-word shingles."""
    return jaccard_join.similar_groups(documents(spark, tables_dir), words=4, percent=85)


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a classifier that heuristic labellers taught."""
    docs = documents(spark, tables_dir)
    return weak_labels.rate(docs, weak_labels.learn(docs))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest uncorrelated directions."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"), components=16)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from the other sources of its language."""
    return divergence.audit(documents(spark, tables_dir))


def find_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that reveal it."""
    return private_data.report(documents(spark, tables_dir))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page capture with the verdict of the domain list in force when it was fetched."""
    apply_session_settings(spark)
    captures, lists = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("page_captures", "domain_lists"))
    return url_lists.judge_by_lists(captures, lists)


JUDGE_URLS_SQL = """
WITH parts AS (
  SELECT row_number() OVER () AS id, url, fetched_at, nullif(lower(regexp_replace(regexp_replace(regexp_replace(
           regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1), '^.*@', '', 's'), ':[0-9]+$', ''), '[.]$', '')), '') AS host,
         (SELECT max(published_at) FROM domain_lists WHERE published_at <= fetched_at) AS published_at
  FROM page_captures),
asked AS (SELECT id, published_at, unnest(list_transform(range(1, len(string_split(host, '.')) + 1),
            lambda k: array_to_string(string_split(host, '.')[k:], '.'))) AS domain FROM parts WHERE host IS NOT NULL),
entries AS (SELECT published_at, lower(trim(domain, ' ' || chr(9))) AS domain, max(verdict) AS verdict FROM domain_lists GROUP BY ALL),
best AS (SELECT id, domain, verdict FROM asked JOIN entries USING (published_at, domain)
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY length(domain) DESC) = 1)
SELECT url, fetched_at, host, published_at, domain, verdict FROM parts LEFT JOIN best USING (id)"""
