"""Exact duplicates by sorting contents.

Each task first folds equal texts it meets into one row, so a text that fills a
third of the table travels once per task. The folded rows are range-partitioned
by content at sampled splitters and sorted externally by Spark; equal texts then
stand next to each other, and comparing neighbours in full closes the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str) -> "F.Column":
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and block of about FOLD_BYTES: its smallest and largest id and count."""
    seen: dict[bytes, list] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        low, high, size = zip(*seen.values())
        return pa.record_batch([pa.array(seen, pa.binary()), pa.array(low, pa.int64()),
                                pa.array(high, pa.int64()), pa.array(size, pa.int64())],
                               ["content", "low", "high", "size"])

    for batch in batches:
        for doc_id, content in zip(batch[0].to_pylist(), batch[1]):
            content = content.as_py()
            group = seen.get(content)
            if group is None:
                seen[content] = [doc_id, doc_id, 1]
                held += len(content)
            else:
                if doc_id is not None:
                    group[0] = doc_id if group[0] is None else min(group[0], doc_id)
                    group[1] = doc_id if group[1] is None else max(group[1], doc_id)
                group[2] += 1
            if held > FOLD_BYTES:
                yield flush()
                seen.clear()
                held = 0
    if seen:
        yield flush()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Closes a group whenever a content differs from its neighbour before it."""
    current, row = None, None
    for batch in batches:
        out = []
        digests, contents, lows, highs, sizes = (batch[k] for k in range(5))
        for digest, content, low, high, size in zip(digests.to_pylist(), contents, lows.to_pylist(),
                                                    highs.to_pylist(), sizes.to_pylist()):
            content = content.as_buffer()
            if row is not None and content.equals(current):
                row[1] = min((x for x in (row[1], low) if x is not None), default=None)
                row[2] = max((x for x in (row[2], high) if x is not None), default=None)
                row[3] += size
            else:
                if row is not None:
                    out.append(row)
                current, row = content, [digest, low, high, size]
        if current is not None:
            current = pa.py_buffer(current.to_pybytes())
        if out:
            yield _group_batch(out)
    if row is not None:
        yield _group_batch([row])


def _group_batch(rows: list) -> pa.RecordBatch:
    digest, low, high, size = zip(*rows)
    return pa.record_batch([pa.array(digest, pa.string()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                            pa.array(size, pa.int64())], ["text_sha256", "low", "high", "group_size"])


def content_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text_sha256, low, high, group_size): each distinct normalised text with
    the smallest and largest id that has it and its number of rows."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        normalised(text_column).cast("binary").alias("content"))
    folded = texts.mapInArrow(_fold, "content binary, low long, high long, size long")
    # Splitters are sampled from a short key, so long texts never reach the driver;
    # the digest behind the first bytes spreads texts that begin alike.
    keyed = folded.select(F.sha2("content", 256).alias("digest"), "content", "low", "high", "size")
    ranged = keyed.repartitionByRange(F.substring("content", 1, 16), "digest")
    return (ranged.sortWithinPartitions("content")
            .mapInArrow(_groups, "text_sha256 string, low long, high long, group_size long"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; ``keep`` says whether
    the smallest or the largest id of a group stays. Null and empty texts are one
    group. A null id never stays unless the whole group has none; rows that
    repeat the id that stays are all marked kept. An empty table gives no rows;
    other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    groups = content_groups(docs, id_column, text_column).select(
        "text_sha256", F.col("low" if keep == "smallest" else "high").alias("keep_id"), "group_size")
    rows = docs.select(F.col(id_column), F.sha2(normalised(text_column).cast("binary"), 256).alias("text_sha256"))
    return (rows.join(groups, "text_sha256")
            .select(F.col(id_column), "keep_id", "group_size",
                    F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table; the newest row (largest id) stays."""
    return exact_duplicates(spark.read.parquet(f"{input_dir}/documents.parquet"), keep="largest")
