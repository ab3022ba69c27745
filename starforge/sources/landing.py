"""Landing-zone readers: JSON files in ``<root>/<yyyy-MM-dd>/<HH>/`` folders.

The folders are not ``key=value`` partitions, so slices are chosen with path
globs, and each record's source file comes from the scan's ``_metadata``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.tables import file_system

# The landing record: nine event fields from the game client and three
# transport fields, in alphabetical order, with their stored types.
LANDING_FIELDS = [
    ("Class", T.StringType()),
    ("Dice", T.LongType()),
    ("EventEnqueuedUtcTime", T.StringType()),
    ("EventProcessedUtcTime", T.StringType()),
    ("GameID", T.LongType()),
    ("Location", T.StringType()),
    ("Name", T.StringType()),
    ("PartitionId", T.LongType()),
    ("Race", T.StringType()),
    ("Roll", T.LongType()),
    ("RollDateTime", T.StringType()),
    ("SystemID", T.LongType()),
]
LANDING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LANDING_FIELDS])
LANDING_COLUMNS = [n for n, _ in LANDING_FIELDS]


def slice_glob(root: str, date: str = "*", hour: str = "*", file_pattern: str = "*.json") -> str:
    """Glob of the chosen date and hour folders; ``*`` means all."""
    return f"{root.rstrip('/')}/{date}/{hour}/{file_pattern}"


def matching_folders(spark: SparkSession, glob: str) -> list[str]:
    """The folders of ``glob`` with its file pattern taken off; none when the pattern matches no file in any of them."""
    parent, _, pattern = glob.rpartition("/")
    fs, place = file_system(spark, parent)
    folders = [found.getPath().toString() for found in fs.globStatus(place) or [] if found.isDirectory()]
    return folders if any(fs.globStatus(file_system(spark, f"{folder}/{pattern}")[1]) for folder in folders) else []


def inferred_schema(spark: SparkSession, paths: str | list[str], fmt: str, options: dict[str, str]) -> T.StructType:
    """The schema that Spark infers for the files of ``paths``.

    For JSON lines it comes from the lines of a text scan, since the JSON reader's own inference
    lists every file once more by its single path.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt != "json" or options["multiLine"] == "true" or {"encoding", "charset"} & {name.lower() for name in options}:
        return reader.load(paths).schema
    lines = spark.read.format("text").options(**options).load(paths).select("value")
    strings = getattr(lines._jdf, "as")(spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING())
    return T.StructType.fromJson(json.loads(reader._jreader.json(strings).schema().json()))


def read_landing(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = LANDING_SCHEMA,
                 fmt: str = "json", multiline: bool = False, drift: bool = False,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Read landing files with a declared schema (no inference pass by default).

    * ``multiline`` reads files that each hold one JSON document (for example an
      array of records) instead of one object per line.
    * ``drift`` keeps fields the declaration lacks: the declared fields keep
      their types and extra fields found in the files are appended. This costs
      one inference pass over the files.
    * ``schema=None`` infers everything.

    A glob that matches no file raises an error instead of giving no rows. The files of a
    single glob are listed folder by folder, since there are far fewer folders than files.
    """
    if isinstance(paths, str) and "*" in paths.rpartition("/")[2] and "pathGlobFilter" not in (options or {}):
        folders = matching_folders(spark, paths)
        if folders:
            options = {**(options or {}), "pathGlobFilter": paths.rpartition("/")[2]}
            paths = folders
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("multiLine", str(multiline).lower())
    if drift and schema is not None:
        inferred = inferred_schema(spark, paths, fmt, {**(options or {}), "multiLine": str(multiline).lower()})
        declared = {f.name for f in schema.fields}
        extra = [f for f in inferred.fields if f.name not in declared]
        schema = T.StructType(list(schema.fields) + extra)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)


def relative_source(root_name: str = "landing") -> Column:
    """Path of the scanned file relative to the landing root's parent.

    For ``.../<root_name>/2025-06-04/00/f.json`` it gives
    ``<root_name>/2025-06-04/00/f.json``.
    """
    return F.concat(F.lit(root_name + "/"), F.substring_index(F.col("_metadata.file_path"), f"/{root_name}/", -1))


def with_file_lineage(df: DataFrame, struct_name: str | None = "_MetaData",
                      source_name: str | None = "source_file", root_name: str = "landing") -> DataFrame:
    """Add the source file of each record: a metadata struct and/or a relative path.

    Must be applied directly to a file scan, whose hidden ``_metadata`` column
    carries the path, name, size and modification time of the file.
    """
    out = df
    if struct_name:
        out = out.withColumn(struct_name, F.struct(
            relative_source(root_name).alias("file_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_modification_time").alias("file_modification_time"),
        ))
    if source_name:
        out = out.withColumn(source_name, relative_source(root_name))
    return out


def register_landing(df: DataFrame, name: str) -> DataFrame:
    """Expose a landing read to SQL as a temporary view."""
    df.createOrReplaceTempView(name)
    return df
