"""Rare spellings grouped under the common word they differ from by one letter.

An added, missing or wrong letter changes how often each letter occurs in a word by two at
most: one letter more, one less. Words are therefore points in the space of letter counts.
The planes of a k-d tree, laid through a sample of them, deal the words to cells; a word is
looked up in its own cell and in those that one letter more and one less can reach. Within
a cell, a tree per word length prunes by boxes. Only what remains is compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.arrays import gathered
from claimwise.llm.tables import written

LEAST_LETTERS = 6
LEAST_USES = 5
#: How many times as frequent the usual form of a word must be.
FORM_RATIO = 5

#: a to z have a count each, all other letters share the rest.
AXES = 32
LEAF = 24
CELL_WORDS = 10_000
#: Words sampled for each cell to lay the planes between cells.
CELL_SAMPLE = 32
SEARCHED_AT_ONCE = 4096

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code points, letters per word) of all words."""
    text = words.to_pylist()
    return (np.frombuffer("".join(text).encode("utf-32-le"), np.uint32),
            np.fromiter(map(len, text), np.int64, len(text)))


def letter_counts(words: pa.Array) -> np.ndarray:
    """One row per word. Counts beyond 255 are alike, which only makes words seem nearer."""
    code, sizes = letters(words)
    axis = np.where((code >= 97) & (code < 123), code - 97, 26 + code % (AXES - 26)).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.minimum(np.bincount(row * AXES + axis, minlength=len(sizes) * AXES), 255).astype(np.int16).reshape(-1, AXES)


class Tree:
    """A k-d tree over rows of letter counts. ``order`` lists the points leaf by leaf."""

    def __init__(self, points: np.ndarray, leaf: int, sample: bool = False):
        """The boxes of a sample reach to the planes, those of all points fit tightly."""
        self.order = np.arange(len(points))
        self.low, self.high, self.spans, self.children = [], [], [], []
        open_ = [(0, len(points), np.full(AXES, -1, np.int16), np.full(AXES, 256, np.int16), None)]
        while open_:
            begin, end, low, high, parent = open_.pop()
            own = points[self.order[begin:end]]
            least, most = own.min(0, initial=256), own.max(0, initial=-1)
            node = len(self.spans)
            if parent is not None:
                self.children[parent].append(node)
            self.low.append(low if sample else least)
            self.high.append(high if sample else most)
            self.spans.append((begin, end))
            self.children.append([])
            if end - begin <= leaf or (least == most).all():
                continue
            axis = int(np.argmax(own.var(0)))
            plane = int(np.median(own[:, axis]))
            if plane == most[axis]:
                plane -= 1
            below = own[:, axis] <= plane
            rows = self.order[begin:end].copy()
            middle = begin + int(below.sum())
            self.order[begin:middle], self.order[middle:end] = rows[below], rows[~below]
            left_high, right_low = high.copy(), low.copy()
            left_high[axis], right_low[axis] = plane, plane + 1
            open_ += [(begin, middle, low, left_high, node), (middle, end, right_low, high, node)]
        self.low, self.high, self.spans = np.array(self.low), np.array(self.high), np.array(self.spans)
        self.is_leaf = np.array([not pair for pair in self.children])
        self.children = np.array([pair or [0, 0] for pair in self.children])

    def leaves(self, words: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """(word, leaf) for each leaf whose box can be reached with so many letters more
        and so many fewer."""
        word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        found = []
        while len(word):
            near = ((np.maximum(self.low[node] - words[word], 0).sum(1) <= more)
                    & (np.maximum(words[word] - self.high[node], 0).sum(1) <= fewer))
            word, node = word[near], node[near]
            leaf = self.is_leaf[node]
            found.append((word[leaf], node[leaf]))
            word, node = np.repeat(word[~leaf], 2), self.children[node[~leaf]].ravel()
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, node)


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row k of ``b`` is row k of ``a`` with one letter replaced or, if its rows are
    longer, with one letter added."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return before + after >= a.shape[1]


def near_words(words: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, near word) by number: each word against those ``inside`` the cell. A
    pair of different lengths is found from the shorter word."""
    code, sizes = letters(words)
    starts = np.cumsum(sizes) - sizes
    counts = letter_counts(words)
    found = [(np.empty(0, np.int64),) * 2]
    for size in np.unique(sizes[inside]):
        points = np.flatnonzero(inside & (sizes == size))
        tree = Tree(counts[points], LEAF)
        for shorter in (0, 1):
            asked = np.flatnonzero(sizes == size - shorter)
            for at in range(0, len(asked), SEARCHED_AT_ONCE):
                block = asked[at:at + SEARCHED_AT_ONCE]
                word, leaf = tree.leaves(counts[block], more=1, fewer=1 - shorter)
                begin, end = tree.spans[leaf].T
                a = block[np.repeat(word, end - begin)]
                b = points[tree.order[gathered(begin, end - begin)]]
                apart = np.abs(counts[a] - counts[b]).sum(1) <= 2 - shorter
                a, b = a[apart], b[apart]
                rows = max(1, (1 << 22) // int(size))
                for k in range(0, len(a), rows):
                    x, y = a[k:k + rows], b[k:k + rows]
                    near = one_letter_apart(code[starts[x][:, None] + np.arange(size - shorter)],
                                            code[starts[y][:, None] + np.arange(size)])
                    found.append((x[near], y[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _deal(planes: Tree):
    """Each word to every cell where near words may be; ``inside`` marks its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SEARCHED_AT_ONCE):
                part = batch.slice(at, SEARCHED_AT_ONCE)
                counts = letter_counts(part["word"])
                word, cell = planes.leaves(counts, 1, 1)
                inside = ((planes.low[cell] <= counts[word]) & (counts[word] <= planes.high[cell])).all(1)
                rows = part.take(pa.array(word))
                yield pa.record_batch([pa.array(cell), rows["word"], rows["n"], pa.array(inside)],
                                      ["cell", "word", "n", "inside"])
    return run


def _search(cell: pa.Table) -> pa.Table:
    words, n = cell["word"].combine_chunks(), cell["n"].combine_chunks()
    a, b = near_words(words, cell["inside"].to_numpy())
    # Of words with different lengths, the longer one learns of the shorter one here.
    longer = np.flatnonzero(np.not_equal(*(letters(words)[1][x] for x in (a, b))))
    a, b = pa.array(np.concatenate((a, b[longer]))), pa.array(np.concatenate((b, a[longer])))
    return pa.table([words.take(a), words.take(b), n.take(b)], ["word", "near", "near_n"])


def letter_runs(text: Column) -> Column:
    """All words of a text, with A-Z lower-cased; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def frequent_words(uses: DataFrame) -> DataFrame:
    """(word, n) from one row per use of a ``word``: those of at least LEAST_LETTERS
    letters that are used LEAST_USES times."""
    return (uses.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_USES))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n) that differ
    by one letter, both ways round. Words made of the same letters share a cell."""
    cells = -(-words.count() // CELL_WORDS)
    sample = words.orderBy(F.xxhash64("word"), "word").limit(cells * CELL_SAMPLE).select("word").toArrow()
    planes = Tree(letter_counts(sample["word"].combine_chunks()), CELL_SAMPLE, sample=True)
    dealt = words.select("word", "n").mapInArrow(_deal(planes), "cell long, word string, n long, inside boolean")
    return dealt.groupBy("cell").applyInArrow(_search, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row per word: (word, form, root, n, n_near, form_n).

    ``words`` has distinct words and their uses n. A word's form is the most frequent word
    one letter away (of several, the first in code-point order) if it is FORM_RATIO times
    as frequent, else null; its root is the end of the chain of forms. An empty table
    gives no rows; other columns are ignored.
    """
    words = written(words.select("word", "n"), "words")
    near = (near_pairs(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("uses"), "near")).alias("best")))
    usual = -F.col("best.uses") >= FORM_RATIO * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.uses")).alias("form_n")), "spelling-forms")
    # Each form is FORM_RATIO times as frequent as the one before, so chains are short;
    # every round doubles the steps that a word has taken.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = written(steps, "spelling-roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            break
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (found.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
