"""Reading the raw tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimwise.schemas import RAW_SCHEMAS


def table_path(input_dir: str, name: str) -> str:
    """Location of raw table ``name`` (``<input_dir>/<name>.parquet``)."""
    return os.path.join(input_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` with its declared layout (no schema-inference job).
    Parquet keeps the scan columnar, so projections and filters downstream are
    pushed into the reader."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(input_dir, name))


def stored_bytes(spark: SparkSession, *paths: str) -> int:
    """Size of these files and folders together, asked of the file systems that serve them."""
    found = 0
    for path in paths:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        found += jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()
    return found
