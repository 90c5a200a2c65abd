"""Near duplicates by SimHash fingerprints, found with the binary Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The Golay
code is perfect: every 23-bit word lies within 3 bits of exactly one of its 4096
codewords. Take a segment's keys to be the codewords within 4 bits (one, or six).
Two segments that differ in at most 2 bits then share a key: the codeword nearest
to a word halfway between them. Fingerprints that differ in at most 4 bits can
exceed 2 differing bits in one segment only, so two of the three segments share a
key each. Fingerprints are grouped by such pairs of keys and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.tables import documents, written
from claimwise.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: (first bit, bits) of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints of a bucket up to which all its pairs are compared at once.
SMALL_BUCKET = 8

# Bit j of a byte as the j-th byte of a word: sums of up to 255 such words count bits.
_SPREAD = np.array([sum((b >> j & 1) << 8 * j for j in range(8)) for b in range(256)], np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles'
    hashes. A shorter text is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(spread, np.arange(0, last, 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.uint64)[0])


def _remainder(word: int) -> int:
    """A 23-bit word modulo the generator: 0 for codewords."""
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


def _neighbour_table() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder the errors of at most 4 bits that cause it, as the change
    of the codeword's index (its upper 12 bits), and how many there are."""
    bits = [_remainder(1 << k) for k in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for error in combinations(range(23), weight):
            rest = index = 0
            for k in error:
                rest ^= bits[k]
                index ^= 1 << k >> 11
            found[rest].append(index)
    changes = np.zeros((2048, 6), np.int64)
    for rest, own in enumerate(found):
        changes[rest, :len(own)] = own
    return changes, np.array([len(own) for own in found])


def codeword_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(indices of the codewords within 4 bits of each 23-bit word, their number)."""
    changes, sizes = _TABLE
    rest = np.zeros(len(words), np.int64)
    for k in range(23):
        rest ^= np.where(words >> k & 1, _remainder(1 << k), 0)
    return (words >> 11)[:, None] ^ changes[rest], sizes[rest]


_TABLE = _neighbour_table()


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, fingerprint) for each pair of segments and each pair of their codewords."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        for part in np.array_split(prints, len(prints) // 20_000 + 1):
            keys = [codeword_keys((part >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64))
                    for first, size in SEGMENTS]
            for pair, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                (left, n_left), (right, n_right) = keys[a], keys[b]
                slots = np.arange(6)
                used = (slots < n_left[:, None])[:, :, None] & (slots < n_right[:, None])[:, None, :]
                key = (pair << 24) | (left[:, :, None] << 12) | right[:, None, :]
                row = np.nonzero(used)[0]
                yield pa.record_batch([pa.array(key[used]), pa.array(part[row].view(np.int64))], ["key", "fingerprint"])


def bucket_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one bucket as all close pairs would,
    but at most one per fingerprint: a search that drops what it has reached."""
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                links += [(at, x) for x in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return links


def _close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within the buckets (equal, neighbouring keys): every close pair of a
    small bucket, a search through a larger one."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    left, right = [], []
    for lag in range(1, min(SMALL_BUCKET, int(sizes.max()))):
        near = small[lag:] & (keys[lag:] == keys[:-lag]) & (np.bitwise_count(prints[lag:] ^ prints[:-lag]) <= max_bits)
        left.append(prints[:-lag][near])
        right.append(prints[lag:][near])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        if links := bucket_links(prints[start:start + size], max_bits):
            left.append(np.array([a for a, _ in links], np.uint64))
            right.append(np.array([b for _, b in links], np.uint64))
    none = np.empty(0, np.uint64)
    pairs = np.stack([np.concatenate([none, *left]), np.concatenate([none, *right])]).view(np.int64)
    pairs = np.unique(np.sort(pairs, axis=0), axis=1)
    return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])


def _linked(max_bits: int):
    """Compares the fingerprints of each key; rows come sorted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy()))
            prints = np.concatenate((prints, batch["fingerprint"].to_numpy().view(np.uint64)))
            open_from = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if open_from:
                yield _close_pairs(keys[:open_from], prints[:open_from], max_bits)
                keys, prints = keys[open_from:], prints[open_from:]
        if len(keys):
            yield _close_pairs(keys, prints, max_bits)
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst): links between distinct fingerprints (column ``fingerprint``, long)
    that connect whatever pairs of at most ``max_bits`` (up to 4) differing bits connect."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find pairs of at most 4 differing bits")
    keyed = prints.select("fingerprint").distinct().mapInArrow(_pair_keys, "key long, fingerprint long")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_linked(max_bits), "src long, dst long").distinct())


def _fingerprinted(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["__text"].cast(pa.binary())
            prints = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in texts], np.uint64)
            yield pa.record_batch([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])
    return run


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: (id, fingerprint as 16 hexadecimal digits, component_id).

    ``component_id`` is the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. A null id never names a component unless all ids in
    it are null. Repeated rows stay; an empty table gives no rows; other columns
    are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("__text"))
    rows = written(texts.mapInArrow(_fingerprinted(shingle_words), "id long, fingerprint long"), "fingerprints")
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("low"))
    links = written(fingerprint_links(smallest, max_bits), "fingerprint-links")
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    groups = smallest.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    named = groups.select("fingerprint", "component").join(names, "component")
    return (rows.join(named, "fingerprint")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all columns unchanged, whose id names their component. Documents
    without an id, which cannot be told apart, all stay if any of them has to; so do
    rows that share an id."""
    groups = simhash_groups(docs, id_column, text_column, shingle_words, max_bits)
    kept = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("__id")).distinct()
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col("__id")), "left_semi")


def document_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return simhash_groups(documents(spark, input_dir))
