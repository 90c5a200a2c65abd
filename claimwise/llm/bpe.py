"""Byte-level BPE over a table of distinct words.

BPE merges never cross the words its split pattern finds, so a word always gives
the same token ids. Documents are stored as sequences of word numbers, the words
of all blocks of documents meet in one place each, where every distinct word is
encoded once, and the ids return to their positions in the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.arrays import chunks, flat_bytes, gathered, mixed, prefix_hashes, span_hashes
from claimwise.llm.spans import same_bytes
from claimwise.llm.tables import documents
from claimwise.session import scratch_path

BLOCK_BYTES = 24 << 20
COMPRESSION_LEVEL = 4

#: The split pattern of the vocabulary. word_starts() finds the same words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, SPACE, OTHER = range(4)
SHORT_ENDINGS = np.isin(np.arange(128), [ord(x) for x in "stmd"])
LONG_ENDINGS = [("r", "e"), ("v", "e"), ("l", "l")]


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                      if token not in special}
        self.special = {content.encode(): i for content, i in special.items()}
        self.encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        pieces = [b""] * (1 + max([*self.ranks.values(), *self.special.values()]))
        for piece, i in (self.ranks | self.special).items():
            pieces[i] = piece
        self.piece_lengths = np.array([len(p) for p in pieces])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def encode_word(self, word: bytes) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        return self.encoding.encode_ordinary(word.decode())

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids' pieces; broken UTF-8 becomes replacement characters."""
        data = self.piece_bytes[gathered(self.piece_starts[ids], self.piece_lengths[ids])].tobytes()
        return data.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for first, kind in (("L", LETTER), ("N", NUMBER), ("Z", SPACE)):
        kinds[[i for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i))[0] == first]] = kind
    kinds[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return kinds


def word_starts(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Byte positions at which the words of PATTERN begin; special tokens are words."""
    raw = data.tobytes()
    bounds, inner = [offsets[:-1]], []
    for token in special:
        at = raw.find(token)
        while at >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token) - 1, "right"):
                bounds.append(np.array([at, at + len(token)]))
                inner.append(np.arange(at + 1, at + len(token)))
            at = raw.find(token, at + len(token))
    where = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    n = len(code)
    if not n:
        return where
    kind = np.append(_kinds()[code], SPACE)
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(where, np.concatenate(bounds))] = True
    first[n] = True
    starts = first[:n].copy()
    starts[1:] |= kind[1:n] != kind[:n - 1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (code[:-1] == 32) & ~first[1:n]
    # The last white space before a word is apart from the rest; a blank joins the word.
    starts |= (kind[:n] == SPACE) & (kind[1:] != SPACE) & ~first[1:]
    contraction = np.flatnonzero((code == 39) & starts & ~after_blank & (kind[1:] == LETTER) & ~first[1:])
    starts &= ~(after_blank & (kind[:n] != SPACE))
    for at in contraction:
        one = code[at + 1]
        two = code[at + 2] if at + 2 < n and not first[at + 2] else 0
        if one < 128 and SHORT_ENDINGS[one]:
            size = 2
        elif (chr(one), chr(two)) in LONG_ENDINGS:
            size = 3
        else:
            continue
        starts[at + 1] = False
        if at + size < n:
            starts[at + size] = True
    if inner:
        starts[np.searchsorted(where, np.concatenate(inner))] = False
    return where[starts]


def numbered_words(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(number of each word, words per text, the distinct words by number)."""
    codes, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    number: dict[bytes, int] = {}
    for lo, hi in chunks(np.diff(offsets)):
        part, bounds = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        starts = word_starts(part, bounds, special)
        ends = np.append(starts[1:], len(part))[:len(starts)]
        own, firsts = _first_of_each(mixed(span_hashes(prefix_hashes(part), starts, ends)))
        if not same_bytes(part, starts, ends, firsts[own]):
            own, firsts = _first_of_each(np.array([part[a:b].tobytes() for a, b in zip(starts, ends)], object))
        raw = part.tobytes()
        names = [number.setdefault(raw[a:b], len(number)) for a, b in zip(starts[firsts].tolist(), ends[firsts].tolist())]
        codes.append(np.array(names, np.int32)[own])
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(codes), np.concatenate(counts), list(number)


def _first_of_each(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of each value's distinct value, where each distinct value stands first)."""
    codes, distinct = pd.factorize(values)
    firsts = np.empty(len(distinct), np.int64)
    firsts[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, firsts


def packed(**columns: pa.Array) -> bytes:
    """Columns as one compressed value, which Spark moves and stores as it is."""
    batch, out = pa.record_batch(columns), pa.BufferOutputStream()
    codec = pa.Codec("zstd", compression_level=COMPRESSION_LEVEL)
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(value: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(value).read_next_batch()


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


#: Rows without a shard hold a block's documents, the others its words of one shard.
BLOCKS = "block long, shard int, data binary"


def _split(path: str, shards: int):
    """Documents as word numbers, and each block's distinct words dealt to shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = list(vocabulary(path).special)
        for batch in batches:
            data, offsets = flat_bytes(batch["text"])
            for lo, hi in chunks(np.diff(offsets), BLOCK_BYTES):
                codes, counts, words = numbered_words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], special)
                shard = np.array([zlib.crc32(w) % shards for w in words], np.int32)
                slots = np.argsort(shard, kind="stable").astype(np.int32)
                used, sizes = np.unique(shard, return_counts=True)
                table = pa.array(words, pa.binary())
                rows = [packed(id=batch["id"].slice(lo, hi - lo), codes=lists(codes.astype(np.int32), counts))]
                for own in np.split(slots, np.cumsum(sizes)[:-1]) if len(words) else ():
                    rows.append(packed(slots=pa.array(own), words=table.take(pa.array(own))))
                yield pa.record_batch([pa.array(np.full(len(rows), uuid.uuid4().int >> 65)),
                                       pa.array([None, *used.tolist()], pa.int32()), pa.array(rows, pa.binary())],
                                      ["block", "shard", "data"])
    return run


def _encode(path: str):
    """Encodes each distinct word of a shard once, for all blocks that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        small = np.min_scalar_type(len(vocab.piece_lengths))
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for value in batch["data"]:
                own = unpacked(value.as_buffer())
                found = []
                for word in own["words"].to_pylist():
                    tokens = known.get(word)
                    if tokens is None:
                        tokens = known[word] = vocab.encode_word(word)
                    found.append(tokens)
                ids = np.array([i for tokens in found for i in tokens], small)
                rows.append(packed(slots=own["slots"], ids=lists(ids, np.array([len(tokens) for tokens in found]))))
            yield pa.record_batch([batch["block"], pa.array(rows, pa.binary())], ["block", "data"])
    return run


def encoded_documents(docs: DataFrame, tokenizer: str, summary: Callable, schema: str,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every text and gives ``summary(doc_ids, ids, offsets)`` of each block
    of documents: ``ids`` holds the token ids of document k from offsets[k] on.

    ``tokenizer`` is the path of the vocabulary's JSON file, readable by all workers.
    Blocks are stored in buckets, so documents stay where they are while ids return.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    name = f"word_blocks_{uuid.uuid4().hex[:12]}"
    (texts.mapInArrow(_split(tokenizer, shards), BLOCKS)
     .write.bucketBy(shards, "block").option("compression", "none").option("path", scratch_path(spark, "word-blocks"))
     .saveAsTable(name))
    blocks = spark.table(name)
    ids = (blocks.where("shard is not null").repartition(shards, "shard").select("block", "data")
           .mapInArrow(_encode(tokenizer), "block long, data binary"))

    def joined(texts: pa.Table, words: pa.Table) -> pa.Table:
        parts = [unpacked(value.as_buffer()) for value in words["data"]]
        slots = np.concatenate([np.empty(0, np.int64), *(part["slots"].to_numpy() for part in parts)]).astype(np.int64)
        sizes = np.concatenate([np.empty(0, np.int64), *(part["ids"].value_lengths().to_numpy() for part in parts)])
        tokens = np.concatenate([np.empty(0, np.uint8), *(part["ids"].flatten().to_numpy() for part in parts)])
        starts, lengths = np.empty(len(slots), np.int64), np.empty(len(slots), np.int64)
        starts[slots], lengths[slots] = np.cumsum(sizes) - sizes, sizes
        out = []
        for value in texts["data"]:
            block = unpacked(value.as_buffer())
            counts, codes = block["codes"].value_lengths().to_numpy(), block["codes"].flatten().to_numpy()
            word_ends = np.concatenate(([0], np.cumsum(counts)))
            for lo, hi in chunks(counts, 1 << 18):
                part = codes[word_ends[lo]:word_ends[hi]]
                token_ends = np.concatenate(([0], np.cumsum(lengths[part]))).astype(np.int64)
                out.append(summary(block["id"].slice(lo, hi - lo), tokens[gathered(starts[part], lengths[part])],
                                   token_ends[word_ends[lo:hi + 1] - word_ends[lo]]))
        return pa.Table.from_batches(out)

    stored = blocks.where("shard is null").select("block", "data")
    return stored.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(joined, schema)


def token_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, n_tokens, ids_sha256, decoded_sha256), the digests
    of its token ids (little-endian, 32 bits) and of the text decoded from them.

    Null and empty texts have no tokens. Repeated rows and null ids stay; an empty
    table gives no rows; other columns are ignored.
    """
    def summary(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        vocab = vocabulary(tokenizer)
        parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.record_batch([
            doc_ids, pa.array(np.diff(offsets)),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in parts], pa.string()),
            pa.array([hashlib.sha256(vocab.decode(x)).hexdigest() for x in parts], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    found = encoded_documents(docs, tokenizer, summary, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                              id_column, text_column)
    return found.withColumnRenamed("doc_id", id_column)


def document_tokens(spark: SparkSession, input_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` table; the vocabulary is byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names, unless a path is given."""
    return token_digests(documents(spark, input_dir), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
