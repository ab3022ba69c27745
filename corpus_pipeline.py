"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that
it keeps; the last one returns the packed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import exact_dedup, jaccard_join, language, mixing, packing
from starforge.llm.frames import documents, stored
from starforge.llm.queries import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in a language of the table; noise and texts without letters go."""
    return language.keep_identified(docs, language.learn(docs, reject=True))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document for each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source in proportion to its weight, repeating or leaving out documents."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill windows of 4,096 token ids with related documents."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, window=4096, with_ids=True)


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each stage's result for the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
