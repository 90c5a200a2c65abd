"""Current-state tables: the latest version per key, and upserts into a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order_col``.

    Written as ``row_number() = 1`` so Spark inserts a partial group limit ahead
    of the shuffle (only each partition's latest row per key is exchanged). Rows
    tied on (key, order_col) must be copies of one another.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))


def merge_latest(target: DataFrame, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Upsert ``batch`` into ``target`` keeping the latest version per key.

    A batch row replaces a target row of the same key only when it is newer, so an
    old version arriving late changes nothing, and merging the same batch twice is
    a no-op.
    """
    return latest_per_key(target.unionByName(batch), key, order_col)


def bucketed_merge_stats(spark: SparkSession, table_dir: str, batch: DataFrame, key: str,
                         buckets: int) -> tuple[int, int, int]:
    """(inserted, updated, total) for upserting ``batch`` into the bucketed
    current-state table at ``table_dir``.

    A batch key can only match target keys of its own bucket, so only the keys of those
    buckets are compared.
    """
    keys = batch.select(key).distinct().withColumn("bucket", bucket_of(key, buckets))
    current = current_buckets(spark, table_dir)
    touched = {r.bucket for r in keys.select("bucket").distinct().collect()}  # <= buckets ints
    shared = {bucket: version for bucket, version in current.items() if bucket in touched}
    updated = 0
    if shared:
        updated = keys.join(_rows(spark, table_dir, shared).select(key), key, "left_semi").count()
    inserted = keys.count() - updated
    held = _rows(spark, table_dir, current).count() if current else 0
    return inserted, updated, held + inserted


def bucket_of(key_col: str, buckets: int):
    """Stable bucket number of a key, used to partition stored current-state tables."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets)).cast("int")


def rows_per_bucket(merged: DataFrame) -> DataFrame:
    return merged.groupBy("bucket").agg(F.count("*").alias("rows"))


def upsert_into_table(spark: SparkSession, batch: DataFrame, table_dir: str, key: str,
                      order_col: str, buckets: int = 256,
                      summary: Callable[[DataFrame], DataFrame] = rows_per_bucket,
                      keep: Callable[[DataFrame, str, str], DataFrame] = latest_per_key) -> int | None:
    """Upsert ``batch`` into a Parquet table kept in buckets of ``key``; returns the
    number of the new version, or None for an empty batch.

    Only the buckets that the batch touches are read and merged. Their rows are written to
    a new folder ``rows/version=<n>``, and then a manifest to ``summary/version=<n>``: for
    every bucket of the table the version that holds its rows, with its ``summary`` (a small
    table with a column ``bucket``). Readers follow the newest complete manifest. So nothing
    is replaced in place: a stop at any point leaves the table as it was, and the batch can
    be merged again. Replaying a batch changes nothing. One writer at a time.

    ``keep(rows, key, order_col)`` picks the rows to hold from old and new ones together. The
    summary needs a row for each bucket.
    """
    buckets = table_buckets(spark, table_dir, buckets)
    keyed = batch.withColumn("bucket", bucket_of(key, buckets))
    # The distinct bucket numbers of the batch: at most ``buckets`` small ints.
    touched = {r.bucket for r in keyed.select("bucket").distinct().collect()}
    if not touched:
        return None
    manifest = _manifest(spark, table_dir)
    old = {bucket: version for bucket, version in current_buckets(spark, table_dir).items() if bucket in touched}
    merged = keep(_rows(spark, table_dir, old).select(*keyed.columns).unionByName(keyed) if old else keyed, key, order_col)
    version = 1 + max(_numbers(_children(spark, f"{table_dir}/rows"), "version="), default=0)
    rows = f"{table_dir}/rows/version={version}"
    # Rebalance by bucket: files hold few buckets each, and adaptive execution splits a
    # large bucket over several tasks instead of writing it from one.
    merged.hint("rebalance", "bucket").write.parquet(rows)
    new = summary(spark.read.parquet(rows)).withColumn("rows_version", F.lit(version))
    if manifest is not None:
        new = manifest.where(~F.col("bucket").isin(touched)).unionByName(new)
    new.write.parquet(f"{table_dir}/summary/version={version}")
    return version


def drop_superseded(spark: SparkSession, table_dir: str, made: list[int]) -> None:
    """Removes those of the versions ``made`` by the calling job that no bucket needs any
    more, but for the last two, which may still be read."""
    needed = set(current_buckets(spark, table_dir).values()) | set(made[-2:])
    for version in [v for v in made if v not in needed]:
        for part in ("summary", "rows"):
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{part}/version={version}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        made.remove(version)


def table_buckets(spark: SparkSession, table_dir: str, default: int) -> int:
    """The bucket count of the table at ``table_dir``: the one stored when the table
    was first written (in ``_bucketing``, which Parquet readers skip), else
    ``default``, which is then stored. A key must always map to the same bucket,
    so a table keeps its count for life."""
    marker = f"{table_dir}/_bucketing"
    if path_exists(spark, marker):
        return int(spark.read.json(marker).first()["buckets"])
    spark.createDataFrame([(default,)], "buckets int").coalesce(1).write.mode("overwrite").json(marker)
    return default


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [st.getPath().getName() for st in jpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jpath)]


def _numbers(names: list[str], prefix: str) -> list[int]:
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]


def _manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest manifest that was written to the end; None if the table has no rows yet."""
    for version in sorted(_numbers(_children(spark, f"{table_dir}/summary"), "version="), reverse=True):
        if path_exists(spark, f"{table_dir}/summary/version={version}/_SUCCESS"):
            return spark.read.parquet(f"{table_dir}/summary/version={version}")
    return None


def current_buckets(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The version that holds the current rows of each bucket."""
    manifest = _manifest(spark, table_dir)
    if manifest is None:
        return {}
    return {r.bucket: r.rows_version for r in manifest.select("bucket", "rows_version").distinct().collect()}


def _rows(spark: SparkSession, table_dir: str, versions: dict[int, int]) -> DataFrame:
    """The rows of these buckets in these versions. Other versions are not read."""
    held: dict[int, list[int]] = {}
    for bucket, version in versions.items():
        held.setdefault(version, []).append(bucket)
    found = None
    for version, buckets in sorted(held.items()):
        part = spark.read.parquet(f"{table_dir}/rows/version={version}").where(F.col("bucket").isin(buckets))
        found = part if found is None else found.unionByName(part)
    return found


def read_current_table(spark: SparkSession, table_dir: str, part: str = "rows", schema: str = "") -> DataFrame:
    """The table's current rows, or with ``part="summary"`` the summaries of its buckets. A
    table that nothing was written to yet is empty and has the columns of ``schema``."""
    manifest = _manifest(spark, table_dir)
    if manifest is None:
        return spark.createDataFrame([], schema)
    found = manifest.drop("rows_version") if part == "summary" else _rows(spark, table_dir, current_buckets(spark, table_dir))
    return found.drop("bucket")
