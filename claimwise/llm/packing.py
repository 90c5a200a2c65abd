"""Packing documents into sequences of a fixed number of tokens, best two fit.

Documents of equal length are interchangeable, so the packing is planned on the
number of documents per length: a table no longer than a sequence, whatever the
corpus. A sequence is filled greedily with the longest documents that fit; then
its smallest one gives way to two waiting documents if they fill its place and
the gap more tightly. The resulting pattern is repeated while its lengths last,
so every pattern uses up a length and the plan stays as short as the table.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.bpe import default_tokenizer, encoded_documents
from claimwise.llm.tables import documents, written

CAPACITY = 1024
END_ID = 2
#: Stored rows that are numbered together.
BLOCK_ROWS = 1 << 16


def _longest(have: int, most: int) -> int:
    """The largest length up to ``most`` among the set bits of ``have``, or 0."""
    return (have & ((1 << max(most, 0) + 1) - 1)).bit_length() - 1 if have & ((1 << max(most, 0) + 1) - 2) else 0


def fill(waiting: Counter, capacity: int) -> list[int]:
    """The lengths of the next sequence, from the lengths that wait."""
    left = Counter(waiting)
    have = sum(1 << length for length, n in left.items() if n)
    filled: list[int] = []

    def take(length: int) -> None:
        nonlocal have
        filled.append(length)
        left[length] -= 1
        if not left[length]:
            have ^= 1 << length

    gap = capacity
    while length := _longest(have, gap):
        take(length)
        gap -= length
    if gap and filled:
        smallest = filled[-1]
        best = (smallest, 0, 0)
        longer = have
        while length := _longest(longer, gap + smallest - 1):
            longer ^= 1 << length
            second = _longest(have if left[length] > 1 else have ^ 1 << length, min(length, gap + smallest - length))
            if second and length + second > best[0]:
                best = (length + second, length, second)
            if best[0] == gap + smallest or 2 * length <= best[0]:
                break
        if best[1]:
            filled.pop()
            take(best[1])
            take(best[2])
    return filled


def plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """[(sequences, lengths in each)] that together hold every document once."""
    waiting, patterns = Counter({k: n for k, n in lengths.items() if n}), []
    while waiting:
        pattern = Counter(fill(waiting, capacity))
        times = min(waiting[length] // n for length, n in pattern.items())
        patterns.append((times, pattern))
        for length, n in pattern.items():
            waiting[length] -= n * times
            if not waiting[length]:
                del waiting[length]
    return patterns


def _places(patterns: list[tuple[int, Counter]]) -> dict[int, np.ndarray]:
    """For each length, columns (first index, copies in a sequence, first sequence,
    offset of the first copy): where the documents of that length go, by index."""
    places, used, sequence = defaultdict(list), Counter(), 0
    for times, pattern in patterns:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            places[length].append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64).T for length, rows in places.items()}


def _placed(places: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, index = batch["length"].to_numpy(), batch["index"].to_numpy()
            sequence, offset = np.empty(len(index), np.int64), np.empty(len(index), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                first, copies, start, at = places[int(length)]
                row = np.searchsorted(first, index[own], "right") - 1
                turn, copy = np.divmod(index[own] - first[row], copies[row])
                sequence[own], offset[own] = start[row] + turn, at[row] + copy * length
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.record_batch(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's tokens and end mark, cut into pieces of ``capacity`` tokens;
    what is left over is the first piece."""
    def summary(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        rows = []
        for doc, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            tokens = np.append(ids[a:b], end_id).astype("<u4")
            head = len(tokens) % capacity or capacity
            cuts = [0, *range(head, len(tokens) + 1, capacity)]
            rows += [(doc, k, x, y - x, zlib.crc32(tokens[x:y].tobytes())) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
        doc, piece, start, length, crc = np.array(rows, np.int64).T
        return pa.record_batch([doc_ids.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                                pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return encoded_documents(docs, tokenizer, summary, PIECES, id_column, text_column)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id, offset).

    Null and empty texts are a single end mark. Repeated rows and null ids are
    packed like others; an empty table gives no rows; other columns are ignored.
    """
    pieces = written(document_pieces(docs, tokenizer, capacity, end_id, id_column, text_column), "pieces")
    # Documents of a length are numbered within blocks of stored rows, and blocks one after
    # the other, so however common a length is, its documents are spread over all tasks.
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    pieces = pieces.select("*", block.alias("part"), F.col("_metadata.row_index").alias("row"))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    first = counts.select("length", "part", before.alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    numbered = pieces.withColumn("number", number).join(first, ["length", "part"])
    indexed = numbered.select("doc_id", "piece", "start", "length", "ids_crc32",
                              (F.col("first") + F.col("number") - 1).cast("long").alias("index"))
    return (indexed.mapInArrow(_placed(_places(plan(totals, capacity))), PIECES + ", sequence_id long, offset long")
            .withColumnRenamed("doc_id", id_column))


def document_sequences(spark: SparkSession, input_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 1024 tokens."""
    return packed_documents(documents(spark, input_dir), tokenizer or default_tokenizer())
