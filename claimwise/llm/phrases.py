"""Phrases whose words occur together far more often than apart.

Phrases are counted by dynamic itemset counting. The corpus is dealt into shards that are
scanned in a cycle, one after the other. A longer phrase is counted from the first scan
on before which both phrases it consists of, without its last and without its first word,
have reached the threshold, and until it has seen every shard once. So lengths are counted
side by side, and what cannot be frequent is never counted.

Which phrases have reached the threshold is told to the tasks by bitmaps of fixed size. A
false hit only counts a phrase in vain, over a full cycle like the others.

Counts are dealt into parts by the hash of the phrase. They travel and are stored as blocks,
many in one row, since a row for each of so many rare phrases costs more than counting them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.arrays import LOWER, flat_bytes, gathered, mixed, prefix_hashes, span_hashes, text_chunks, word_spans
from claimwise.llm.spans import distinct_spans
from claimwise.llm.tables import documents, written
from claimwise.session import scratch_path
from claimwise.sources.tables import stored_bytes

LONGEST = 3
LEAST = 10
#: Share of a phrase's occurrences, in percent, that make a longer phrase replace it.
REPLACED_AT = 50
SHARDS = 2
#: Bits of each bitmap, a power of two.
BITMAP = 1 << 25
#: Parts in which each language's phrases are ranked before the parts are.
RANK_PARTS = 64

#: Lower-cases A-Z and turns every mark that ends a piece of text into a line feed.
PIECES = LOWER.copy()
PIECES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10

#: Stored bytes of text for each part in which phrases are added up.
PART_BYTES = 4 << 20
#: Phrases that a task gathers before it sends them to their parts.
GATHERED = 1 << 18

#: A key is a language, a line feed and a phrase; without a phrase it counts all words.
COUNTS = "key string, n long"
#: Many counts in one row: their keys joined, and the arrays of the keys' lengths, of the
#: counts and of the scans that first counted them.
BLOCKS = "part int, keys binary, lengths binary, n binary, seen binary"


class Words:
    """The words of some texts, joined by blanks; a phrase is a span of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: str):
        data = np.append(PIECES[data], np.uint8(32))
        starts, ends, per_text = word_spans(data[:-1], offsets)
        marks = np.cumsum(data == 10)
        # Rises wherever a new piece or text begins.
        self.piece = marks[starts] + np.repeat(np.arange(len(per_text)), per_text)
        sizes = ends - starts + 1
        self.data = data[gathered(starts, sizes)]
        self.ends = np.cumsum(sizes) - 1
        self.starts = self.ends + 1 - sizes
        self.data[self.ends] = 32
        self.sums = prefix_hashes(self.data)

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every phrase of so many words; none spans two pieces."""
        last = np.arange(words - 1, len(self.starts))
        first = last - (words - 1)
        whole = self.piece[first] == self.piece[last]
        first, last = first[whole], last[whole]
        return first, mixed(span_hashes(self.sums, self.starts[first], self.ends[last]))

    def counted(self, first: np.ndarray, hashes: np.ndarray, words: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(the distinct phrases, how often each occurs, their hashes)."""
        starts, ends = self.starts[first], self.ends[first + words - 1]
        codes, place = distinct_spans(self.data, starts, ends, hashes)
        sizes = (ends - starts)[place]
        cuts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        joined = self.data[gathered(starts[place], sizes)]
        phrases = pa.StringArray.from_buffers(len(place), pa.py_buffer(cuts), pa.py_buffer(joined))
        return phrases, np.bincount(codes, minlength=len(place)), hashes[place]


def slots(hashes: np.ndarray, lang: str, bits: int) -> np.ndarray:
    """The bit of each phrase in a bitmap of so many bits."""
    salt = np.uint64(zlib.crc32(lang.encode())) << np.uint64(20)
    return (mixed(hashes ^ salt) & np.uint64(bits - 1)).astype(np.int64)


def _has(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _blocks(counts: pa.Table, part: np.ndarray) -> pa.RecordBatch:
    """A row of BLOCKS for each part; ``part`` names that of each count."""
    order = np.argsort(part, kind="stable")
    numbers, firsts = np.unique(part[order], return_index=True)
    cuts = np.append(firsts, len(part))
    data, offsets = flat_bytes(counts["key"].combine_chunks().take(pa.array(order)))
    columns = [(data, offsets[cuts])]
    for values in (np.diff(offsets).astype(np.int32), counts["n"].to_numpy()[order], counts["seen"].to_numpy()[order]):
        columns.append((values, cuts * values.itemsize))
    return pa.record_batch([pa.array(numbers.astype(np.int32))] + [
        pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
        for values, at in columns], ["part", "keys", "lengths", "n", "seen"])


def _unpacked(blocks: pa.RecordBatch | pa.Table) -> pa.Table:
    """(key, n, seen) of rows of BLOCKS."""
    found = []
    for batch in blocks.to_batches() if isinstance(blocks, pa.Table) else [blocks]:
        keys, lengths, n, seen = (flat_bytes(batch[c])[0] for c in ("keys", "lengths", "n", "seen"))
        # Copied, as the arrays may start anywhere in the batch.
        lengths, n, seen = (np.frombuffer(x.tobytes(), t) for x, t in ((lengths, np.int32), (n, np.int64), (seen, np.int32)))
        cuts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        keys = pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(cuts), pa.py_buffer(keys))
        found.append(pa.table({"key": keys, "n": n, "seen": seen}))
    return pa.concat_tables(found)


def _merge(least: int, unfinished_from: int):
    """Adds up the counts of a part. Leaves out rare phrases that have seen every shard."""
    def run(blocks: pa.Table) -> pa.Table:
        counts = (_unpacked(blocks).group_by("key", use_threads=False).aggregate([("n", "sum"), ("seen", "min")])
                  .rename_columns({"n_sum": "n", "seen_min": "seen"}))
        kept = pc.or_(pc.or_(pc.greater_equal(counts["n"], least), pc.greater_equal(counts["seen"], unfinished_from)),
                      pc.ends_with(counts["key"], "\n"))
        counts = counts.filter(kept)
        return pa.Table.from_batches([_blocks(counts, np.full(len(counts), blocks["part"][0].as_py()))])
    return run


def _frequent(least: int):
    """The counts of frequent phrases and of all words, one per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                counts = _unpacked(batch.slice(k, 1)).select(["key", "n"])
                counts = counts.filter(pc.or_(pc.greater_equal(counts["n"], least), pc.ends_with(counts["key"], "\n")))
                yield from counts.cast(pa.schema([("key", pa.string()), ("n", pa.int64())])).to_batches()
    return run


def _dealt(count, scan: int, parts: int):
    """The counts of a task as BLOCKS, gathered from many texts and dealt by their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for found in count(batches):
            held.append(found)
            rows += len(found)
            if rows >= GATHERED:
                yield _sent(held, scan, parts)
                held, rows = [], 0
        if held:
            yield _sent(held, scan, parts)
        # Python workers live on between tasks.
        held.clear()
        pa.default_memory_pool().release_unused()
    return run


def _sent(held: list[pa.RecordBatch], scan: int, parts: int) -> pa.RecordBatch:
    counts = pa.Table.from_batches(held)
    counts = counts.append_column("seen", pa.array(np.full(len(counts), scan, np.int32)))
    return _blocks(counts, (counts["hash"].to_numpy() % np.uint64(parts)).astype(np.int32))


def _count(first_cycle: bool, bitmaps: Broadcast):
    """Counts the phrases whose cycle covers this scan, as (key, n, hash of the phrase).
    ``bitmaps`` maps a length to the compressed bitmaps of frequent phrases before this scan,
    and before the one a cycle ago."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {words: [np.frombuffer(zlib.decompress(x), np.uint64) for x in pair] for words, pair in bitmaps.value.items()}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            number = langs.indices.to_numpy()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch["text"].take(pa.array(np.flatnonzero(number == k)))
                for _, _, data, offsets in text_chunks(own):
                    texts = Words(data, offsets, lang)
                    first, hashes = texts.phrases(1)
                    wanted = [(1, first, hashes)] if first_cycle else []
                    for words, (now, ago) in sorted(known.items()):
                        shorter = np.zeros((2, len(texts.starts) + 1), bool)
                        at = slots(hashes, lang, 64 * len(now))
                        shorter[0, first], shorter[1, first] = _has(now, at), _has(ago, at)
                        first, hashes = texts.phrases(words + 1)
                        begun, done = shorter[:, first] & shorter[:, first + 1]
                        active = begun & ~done
                        wanted.append((words + 1, first[active], hashes[active]))
                    if first_cycle:
                        yield pa.record_batch([pa.array([f"{lang}\n"]), pa.array([len(texts.starts)]),
                                               pa.array([0], pa.uint64())], ["key", "n", "hash"])
                    for words, first, hashes in wanted:
                        if len(first):
                            phrases, n, hashes = texts.counted(first, hashes, words)
                            keys = pc.binary_join_element_wise(f"{lang}\n", phrases, "")
                            yield pa.record_batch([keys, pa.array(n), pa.array(hashes)], ["key", "n", "hash"])
    return run


def _bits(bits: int, least: int, longest: int):
    """(length, word of its bitmap, bit in the word) of each frequent phrase but the longest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _frequent(least)(batches):
            halves = pc.split_pattern(counts["key"], "\n", max_splits=1, reverse=True)
            phrase = pc.list_element(halves, 1)
            rows = pa.table({"lang": pc.list_element(halves, 0), "words": pc.add(pc.count_substring(phrase, " "), 1), "phrase": phrase})
            rows = rows.filter(pc.and_(pc.not_equal(phrase, ""), pc.less(rows["words"], longest)))
            for (lang, words), own in rows.to_pandas().groupby(["lang", "words"]):
                data, offsets = flat_bytes(pa.array(own["phrase"], pa.string()))
                at = slots(mixed(span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])), lang, bits)
                yield pa.record_batch([pa.array(np.full(len(at), words, np.int32)), pa.array(at >> 6),
                                       pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))],
                                      ["words", "at", "bit"])
    return run


def frequent_bitmaps(counts: DataFrame, least: int, longest: int) -> dict[int, bytes]:
    """For every length but the greatest, a compressed bitmap of the frequent phrases in
    these BLOCKS. At most BITMAP / 64 rows of each length reach the driver."""
    rows = (counts.mapInArrow(_bits(BITMAP, least, longest), "words int, at long, bit long").groupBy("words", "at")
            .agg(F.bit_or("bit").alias("bits")).toArrow())
    words, found = rows["words"].to_numpy(), {}
    for length in range(1, longest):
        bitmap, own = np.zeros(BITMAP // 64, np.uint64), words == length
        bitmap[rows["at"].to_numpy()[own]] = rows["bits"].to_numpy()[own].view(np.uint64)
        found[length] = zlib.compress(bitmap, 1)
    return found


def _phrases(counts: DataFrame) -> DataFrame:
    """(lang, words, phrase, n) of counted keys; no words for the row that counts them all."""
    phrase = F.substring_index("key", "\n", -1)
    blanks = F.length("phrase") - F.length(F.translate("phrase", " ", ""))
    return counts.select(F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"),
                         phrase.alias("phrase"), "n").select(
        "lang", F.when(F.col("phrase") == "", 0).otherwise(blanks + 1).alias("words"), "phrase", "n")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """(lang, words, phrase, n): phrases of up to ``longest`` words that occur ``least``
    times, and for each language a row with 0 words and the number of all its words.

    ``docs`` has the columns lang and text, neither null. Between scans only the counts of
    phrases that are frequent already, or whose cycle is not over, are kept.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-shards")
    (docs.select("lang", "text", (F.monotonically_increasing_id() % shards).alias("shard"))
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    texts = spark.read.schema("lang string, text string, shard long").parquet(path)
    parts = 1 + stored_bytes(spark, path) // PART_BYTES
    none = dict.fromkeys(range(1, longest), zlib.compress(bytes(BITMAP // 8), 1))
    before = [none]  # the bitmaps before each scan
    counts, scan = None, 0
    while True:
        now, ago = before[scan], before[scan - shards] if scan >= shards else none
        if scan >= shards and now == ago:
            return _phrases(counts.mapInArrow(_frequent(least), COUNTS))
        bitmaps = spark.sparkContext.broadcast({words: (now[words], ago[words]) for words in now})
        part = (texts.where(F.col("shard") == scan % shards).select("lang", "text")
                .mapInArrow(_dealt(_count(scan < shards, bitmaps), scan, parts), BLOCKS))
        # A phrase was counted from the scan that first met it on, or from an earlier one.
        counts = written((part if counts is None else counts.unionByName(part))
                         .groupBy("part").applyInArrow(_merge(least, scan - shards + 2), BLOCKS), "phrase-counts")
        before.append(frequent_bitmaps(counts, least, longest))
        scan += 1


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of 2 to ``longest`` words.

    a: occurrences of the phrase, ``least`` at least; l and r: those of its two parts where
    it holds together worst; n: words of the language; score: 1,000,000 a*a / (l*r), rounded
    down. A phrase that mostly occurs within a longer one is left out. A-Z are lower-cased;
    phrases end at punctuation and line ends. Null languages count as "und", null and empty
    texts have no words; repeated rows count each time; an empty table gives no rows; other
    columns are ignored. Texts of any length are counted whole.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = frequent_phrases(texts, longest, least, shards)
    total = counts.where("words = 0").select("lang", "n")
    frequent = counts.where("words > 0")
    phrases = frequent.where("words > 1").withColumnRenamed("n", "a")

    # The longer phrases around each phrase are reached word by word.
    inside = None
    for size in range(2, longest):
        for longer in range(size + 1, longest + 1):
            for skip in range(longer - size + 1):
                part = F.substring_index(F.substring_index("phrase", " ", skip + size), " ", -size)
                row = phrases.where(F.col("words") == longer).select("lang", part.alias("phrase"), F.col("a").alias("around"))
                inside = row if inside is None else inside.unionByName(row)
    if inside is not None:
        most = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
        phrases = (phrases.join(most, ["lang", "phrase"], "left")
                   .where(F.coalesce(100 * F.col("around") < REPLACED_AT * F.col("a"), F.lit(True))).drop("around"))

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                           "right": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)")
    worst = (cut.withColumn("score", score).groupBy("lang", "phrase", "a")
             .agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")))
    return (worst.join(total, "lang")
            .select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))


def first_of_each_language(found: DataFrame, count: int) -> DataFrame:
    """The best-scoring phrases of each language with their rank, from 1. Phrases are
    ranked in parts first, so no task sorts all those of a language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = (found.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= count).drop("part"))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= count)


def document_phrases(spark: SparkSession, input_dir: str, count: int = 2000) -> DataFrame:
    """The 2000 firmest phrases of each language in the ``documents`` table."""
    best = first_of_each_language(collocations(documents(spark, input_dir)), count)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
