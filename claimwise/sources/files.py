"""File sources and sinks: headered CSV, JSON records and Parquet.

Paths are Hadoop URIs, so the same calls read local folders, HDFS or object
stores once the cluster has the connector configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             line_breaks_in_text: bool = False) -> DataFrame:
    """Headered CSV file or folder. With ``schema`` columns are typed by position
    (header names ignored); without it every column is read as text, so values
    such as the zip code ``00123`` keep their leading zeros. Files with line breaks in
    text, and \\n between records, must be read with ``line_breaks_in_text``; Spark cannot
    split such a file."""
    reader = spark.read.option("header", True).option("enforceSchema", True).options(**TEXT_AS_IT_IS)
    if line_breaks_in_text:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", False).csv(path)


# Timestamps are written and read with microseconds so they round-trip exactly.
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON records (JSON Lines, or a one-line array). Fields are matched by name:
    an absent key gives NULL and extra keys are ignored when ``schema`` is given."""
    reader = spark.read.options(**TIMESTAMP_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _write(df: DataFrame, fmt: str, path: str, mode: str, partition_by=(), **options) -> int:
    """Write ``df`` and return the number of rows written, counted while writing."""
    obs = Observation(f"rows_{fmt}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)
    return int(obs.get.get("rows", 0) or 0)


#: Text keeps its padding, quotes are doubled and backslashes stand for themselves.
TEXT_AS_IT_IS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Replace a folder with headered CSV parts; returns data rows written."""
    return _write(df, "csv", path, mode, header=True, **TIMESTAMP_OPTIONS, **TEXT_AS_IT_IS)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Replace a folder with JSON record files; NULL fields are omitted and read
    back as NULL. Returns rows written."""
    return _write(df, "json", path, mode, **TIMESTAMP_OPTIONS)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=(), replace_all: bool = False) -> int:
    """Write Parquet; with ``partition_by``, an overwrite replaces only the partitions
    present in ``df`` (dynamic partition overwrite), or everything with ``replace_all``."""
    if partition_by:
        return _write(df, "parquet", path, mode, partition_by, partitionOverwriteMode="static" if replace_all else "dynamic")
    return _write(df, "parquet", path, mode, partition_by)
