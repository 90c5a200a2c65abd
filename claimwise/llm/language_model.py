"""Scoring texts with a bigram model kept in a log-frequency Bloom filter.

The filter stores no bigrams and no counts. A bigram seen c times is entered once for
every step of a logarithmic scale up to c; asking for step 1, 2, 3 ... until a
membership probe fails gives its count back, rounded to the scale.

The filter is cut into blocks, each as large as its entries need, so it holds every
bigram of the corpus and no machine holds the whole filter. Texts are stored as word
numbers, some million tokens in a row. Each row sends its distinct bigrams and their
counts to the blocks they belong to, where the block is built and then asked for
them, and the steps they reach return to the row.

The chance of a word w after a word v mixes both orders (Witten-Bell smoothing):

    (count of v w + followers of v * share of w) / (count of v + followers of v)

with the share of w among all tokens learnt. The count of v is the sum of its bigrams'
counts as the filter gives them, so rounding takes nothing from the total: the chances of
all words after v sum to one. These sums come from all blocks of bigrams and are added up
in blocks of words, beside exact counts of the words, which also give a plain unigram score.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.arrays import mixed, text_chunks, word_hashes
from claimwise.llm.bpe import lists, packed, unpacked
from claimwise.llm.tables import documents, written
from claimwise.session import scratch_path

START, END = np.uint64(0x5354415254 << 24), np.uint64(0x454E44 << 40)
PAIR = np.uint64(0xD6E8FEB86659FD93)
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)

STEP = np.sqrt(2.0)
MAX_STEPS = 80
HASHES = 4
BITS_PER_ENTRY = 10
GATHERED_TOKENS = 4 << 20


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every token, tokens per text): the lower-cased words, then an end."""
    words, counts = word_hashes(data, offsets)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their distinct words, a few million tokens in a row."""
    def row() -> pa.RecordBatch:
        codes, words = pd.factorize(np.concatenate(tokens))
        texts = packed(id=pa.concat_arrays(ids), held_out=pa.concat_arrays(held_out),
                       codes=lists(codes.astype(np.int32), np.concatenate(sizes)))
        return pa.record_batch([pa.array([uuid.uuid4().int >> 65]), pa.array([texts], pa.binary()),
                                pa.array([words.tobytes()], pa.binary())], ["part", "texts", "words"])

    ids, held_out, tokens, sizes, held = [], [], [], [], 0
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch["text"]):
            found, counts = tokens_of(data, offsets)
            ids.append(batch["id"].slice(lo, hi - lo))
            held_out.append(batch["held_out"].slice(lo, hi - lo))
            tokens.append(found)
            sizes.append(counts)
            held += len(found)
            if held >= GATHERED_TOKENS:
                yield row()
                ids, held_out, tokens, sizes, held = [], [], [], [], 0
    if held:
        yield row()


class Part:
    """A stored row of texts, with its distinct words and bigrams always in the same order.

    The upper half of a bigram's number is that of its first word. First words that share
    these 32 bits count as one.
    """

    def __init__(self, texts: bytes, words: bytes):
        self.texts = unpacked(texts)
        self.sizes = self.texts["codes"].value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = self.texts["codes"].flatten().to_numpy()
        # The start mark before each text is numbered after all words.
        self.words = np.append(np.frombuffer(words, np.uint64), START)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the bigram that ends at each token, first and second word of each bigram)."""
        before = np.concatenate(([0], self.codes[:-1])).astype(np.int64)
        before[self.starts] = len(self.words) - 1
        codes, distinct = pd.factorize(before * len(self.words) + self.codes)
        return codes, *np.divmod(distinct, len(self.words))

    @cached_property
    def bigrams(self) -> np.ndarray:
        _, first, second = self.pairs
        own = mixed(self.words[first] * PAIR + self.words[second])
        return self.words[first] & ~LOW | own & LOW


def joined(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as bytes, one after the other."""
    return b"".join(array.tobytes() for array in arrays)


def parted(data: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays of these types that ``joined`` put together."""
    size = len(data) // sum(np.dtype(kind).itemsize for kind in kinds)
    ends = np.cumsum([0, *(size * np.dtype(kind).itemsize for kind in kinds)])
    return [np.frombuffer(data, kind, size, at) for kind, at in zip(kinds, ends)]


def by_block(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """(the keys' order by the block they belong to, keys in each block)."""
    block = (keys % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
    return np.argsort(block, kind="stable"), np.bincount(block, minlength=blocks)


MESSAGES = "part long, block int, arrays binary"


def messages(part: int | None, keys: np.ndarray, blocks: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """A row for every block, with the arrays' values that belong to its keys."""
    order, sizes = by_block(keys, blocks)
    arrays, ends, used = [array[order] for array in arrays], np.cumsum(sizes), np.flatnonzero(sizes)
    return pa.record_batch([
        pa.array([part] * len(used), pa.int64()), pa.array(used.astype(np.int32)),
        pa.array([joined(*(array[ends[b] - sizes[b]:ends[b]] for array in arrays)) for b in used], pa.binary())],
        ["part", "block", "arrays"])


def _by_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int | None, bytes]]]]:
    """(block, its messages with the part that sent each) from rows sorted by block."""
    at, found = None, []
    for batch in batches:
        for part, block, arrays in zip(*(batch[name].to_pylist() for name in ("part", "block", "arrays"))):
            if found and block != at:
                yield at, found
                found = []
            at = block
            found.append((part, arrays))
    if found:
        yield at, found


def _counted(blocks: int, words: bool):
    """Each row's distinct words or bigrams and how often the texts learnt from have them, by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, texts, own in zip(batch["part"].to_pylist(), batch["texts"], batch["words"]):
                part = Part(texts.as_buffer(), own.as_buffer())
                learnt = np.repeat(~part.texts["held_out"].to_numpy(zero_copy_only=False), part.sizes)
                grams, codes = (part.words, part.codes) if words else (part.bigrams, part.pairs[0])
                counts = np.bincount(codes[learnt], minlength=len(grams)).astype(np.int32)
                yield messages(name, grams >> HALF if words else grams & LOW, blocks, grams, counts)
    return run


def _totals(sent: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(distinct n-grams of a block, their counts over all parts, each part's n-grams by position)."""
    grams, counts = zip(*(parted(arrays, np.uint64, np.int32) for _, arrays in sent))
    codes, distinct = pd.factorize(np.concatenate(grams))
    total = np.bincount(codes, np.concatenate(counts), len(distinct)).astype(np.int64)
    return distinct, total, np.split(codes, np.cumsum([len(g) for g in grams])[:-1])


def steps_of(counts: np.ndarray) -> np.ndarray:
    """The step of the logarithmic scale that a count reaches; 1 for a count of 1."""
    return np.minimum(1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9), MAX_STEPS).astype(np.int64)


def middle_of(steps: np.ndarray) -> np.ndarray:
    """The middle of the counts that reach each step and not the next, 0 for step 0."""
    step = np.arange(MAX_STEPS + 1)
    low = np.ceil(STEP ** (step - 1) - 1e-9)
    return np.where(step > 0, (low + np.maximum(low, np.ceil(STEP ** step - 1e-9) - 1)) / 2, 0.0)[steps]


def _bits(grams: np.ndarray, step: int, size: int) -> Iterator[np.ndarray]:
    """The positions, one array for each hash, of the n-grams' entries for a step."""
    entry = mixed(grams + np.uint64(step * int(PAIR) % (1 << 64)))
    low, high = entry & np.uint64(0xFFFFFFFF), entry >> np.uint64(32) | np.uint64(1)
    for k in range(HASHES):
        yield ((low + np.uint64(k) * high) % np.uint64(size)).astype(np.int64)


def filter_block(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a block that holds all these n-grams."""
    steps = steps_of(counts)
    bits = np.zeros(max(64, int(steps.sum()) * BITS_PER_ENTRY), bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        for at in _bits(grams[steps >= step], step, len(bits)):
            bits[at] = True
    return bits


def steps_in(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The step that each n-gram reaches in a block, 0 if it has no entry."""
    reached, left = np.zeros(len(grams), np.uint8), np.arange(len(grams))
    for step in range(1, MAX_STEPS + 1):
        found = np.ones(len(left), bool)
        for at in _bits(grams[left], step, len(bits)):
            found &= bits[at]
        left = left[found]
        if not len(left):
            break
        reached[left] = step
    return reached


def _bigram_steps(blocks: int):
    """Builds each block of the filter from the counts of all rows and asks it for every row's
    bigrams. Bigrams that no text learnt from has are not asked, as a false answer would add to
    the chances of their first word. What the filter says of each first word's bigrams goes
    on to the blocks of words, from no part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sent in _by_blocks(batches):
            distinct, total, own = _totals(sent)
            learnt = np.flatnonzero(total)
            steps = np.zeros(len(distinct), np.uint8)
            steps[learnt] = steps_in(filter_block(distinct[learnt], total[learnt]), distinct[learnt])
            yield pa.record_batch([
                pa.array([part for part, _ in sent], pa.int64()), pa.array([block] * len(sent), pa.int32()),
                pa.array([steps[codes].tobytes() for codes in own], pa.binary())], ["part", "block", "arrays"])
            codes, first = pd.factorize(distinct[learnt] >> HALF)
            yield messages(None, first, blocks, first, np.bincount(codes, middle_of(steps[learnt]), len(first)),
                           np.bincount(codes, minlength=len(first)))
    return run


#: ``tokens`` and ``distinct`` of the words learnt stand in one row of each block.
WORD_ANSWERS = f"{MESSAGES}, tokens long, distinct long"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every row's words: their exact count, the sum of their bigrams' counts and their followers."""
    for block, received in _by_blocks(batches):
        sent = [(part, arrays) for part, arrays in received if part is not None]
        distinct, total, own = _totals(sent)
        group, first = pd.factorize(distinct >> HALF)
        sums, followers = np.zeros(len(first)), np.zeros(len(first), np.int64)
        place = pd.Index(first)
        for part, arrays in received:
            if part is None:
                words, times, different = parted(arrays, np.uint64, np.float64, np.int64)
                at = place.get_indexer(words)
                sums[at] += times
                followers[at] += different
        answers = (total, sums[group], followers[group])
        rest = [0] * (len(sent) - 1)
        yield pa.record_batch([
            pa.array([part for part, _ in sent], pa.int64()), pa.array([block] * len(sent), pa.int32()),
            pa.array([joined(*(values[codes] for values in answers)) for codes in own], pa.binary()),
            pa.array([int(total.sum()), *rest], pa.int64()), pa.array([int((total > 0).sum()), *rest], pa.int64())],
            ["part", "block", "arrays", "tokens", "distinct"])


def chances(times: np.ndarray, sums: np.ndarray, followers: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The chance of each bigram's second word after its first; the word's own share after a
    first word never seen."""
    return np.where(followers > 0, (times + followers * share) / np.maximum(sums + followers, 1), share)


SCORES = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scored(blocks: int, tokens: int, distinct: int):
    """Scores of a row's texts from what the blocks answered."""
    def returned(answers: pa.Table, words: bool, keys: np.ndarray, *kinds: type) -> list[np.ndarray]:
        own = answers.filter(pc.equal(answers["words"], words)).sort_by("block")["arrays"].to_pylist()
        order, _ = by_block(keys, blocks)
        found = []
        for values in zip(*(parted(arrays, *kinds) for arrays in own)):
            found.append(np.empty(len(keys), values[0].dtype))
            found[-1][order] = np.concatenate(values)
        return found

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(texts["texts"][0].as_buffer(), texts["words"][0].as_buffer())
        counts, sums, followers = returned(answers, True, part.words >> HALF, np.int64, np.float64, np.int64)
        steps, = returned(answers, False, part.bigrams & LOW, np.uint8)
        share = (counts + 0.5) / (tokens + 0.5 * (distinct + 1))
        pairs, first, second = part.pairs
        score = np.log10(chances(middle_of(steps), sums[first], followers[first], share[second]))
        summed = lambda values: np.add.reduceat(values, part.starts)
        return pa.table([
            part.texts["id"], part.texts["held_out"], pa.array(part.sizes), pa.array(summed((counts > 0).astype(np.int64)[part.codes])),
            pa.array(np.full(len(part.sizes), tokens)), pa.array(summed(np.log10(share)[part.codes])), pa.array(summed(score[pairs]))],
            ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def scored_documents(docs: DataFrame, held_out: "F.Column", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), learning from the documents that are not ``held_out``.

    A text's tokens are its words and one end, so null and empty texts have one.
    ``n_known`` counts the tokens seen in training. Documents whose ``held_out`` is
    null are learnt from. Repeated rows and null ids stay; an empty table gives no
    rows; other columns are ignored.

    Rows of texts are stored in buckets, so they stay where they are while answers return.
    """
    spark = docs.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    name = f"numbered_texts_{uuid.uuid4().hex[:12]}"
    (texts.mapInArrow(_numbered, "part long, texts binary, words binary")
     .write.bucketBy(blocks, "part").option("compression", "none").option("path", scratch_path(spark, "numbered-texts"))
     .saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # The files stay; only the name goes.
    at_blocks = lambda sent: sent.repartition(blocks, "block").sortWithinPartitions("block")
    pairs = written(at_blocks(stored.mapInArrow(_counted(blocks, words=False), MESSAGES))
                    .mapInArrow(_bigram_steps(blocks), MESSAGES), "bigram-steps")
    words = written(at_blocks(stored.mapInArrow(_counted(blocks, words=True), MESSAGES).unionAll(pairs.where("part is null")))
                    .mapInArrow(_word_counts, WORD_ANSWERS), "word-counts")
    total = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    answers = (pairs.where("part is not null").withColumn("words", F.lit(False))
               .unionAll(words.select("part", "block", "arrays", F.lit(True))))
    return (stored.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInArrow(_scored(blocks, *total), SCORES).withColumnRenamed("id", id_column))


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Model scores of the ``documents`` table; a fifth of it, dealt by id, is held out."""
    return scored_documents(documents(spark, input_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
