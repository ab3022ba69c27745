"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from math import ceil

from pyarrow import RecordBatch
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starforge.session import new_work_dir

# White space and its complement: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def enclose(docs: DataFrame) -> tuple[DataFrame, Mapping[str, str]]:
    """Rename every column to ``in_<position>`` so that columns an operator adds never clash.

    Returns the renamed frame and a map from the original names.
    """
    names = {name: f"in_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*[f"in_{i}" for i in range(len(docs.columns))]), names


def disclose(docs: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Undo ``enclose``: keep only the original columns, under their own names."""
    return docs.select(*[F.col(inner).alias(name) for name, inner in names.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(parts: DataFrame, merge: Callable[[Iterator[RecordBatch]], Iterator[RecordBatch]], name: str,
           at_once: int = 32) -> Row | None:
    """The single row that is left when ``merge`` turns the rows of a task into one, ``at_once`` rows at a time.

    ``merge`` is a ``mapInArrow`` function from and to the columns of ``parts``. Each level is
    stored, so neither a task nor the driver ever holds more than a few rows. None without rows.
    """
    parts = stored(parts, name)
    while (left := parts.count()) > 1:
        parts = stored(parts.repartition(ceil(left / at_once)).mapInArrow(merge, parts.schema), name)
    return parts.first()


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for NULL."""
    marks = F.regexp_replace(F.regexp_replace(text, WORD, "x"), SPACE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of source tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
