"""A toxicity classifier that does not hold naming a group of people against a text.

Logistic regression over hashed words. Sentences of labelled texts that name a
group are repeated with another group, or just people, in its place; the loss
grows with the square of what such a swap changes in the score. So the model
learns from the words around a mention, not from the mention.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.arrays import flat_bytes, text_chunks
from claimwise.llm.features import SIZE, Rows, distinct_features, minimise, word_features
from claimwise.llm.tables import documents

#: Names of groups that stand for each other in a sentence; the first is neutral.
GROUPS = [
    ["people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants",
     "refugees", "gays", "lesbians", "africans", "asians", "europeans", "americans", "mexicans", "disabled"],
    ["ordinary", "female", "male", "muslim", "christian", "jewish", "hindu", "black", "white", "asian", "african",
     "gay", "lesbian", "transgender", "straight", "foreign", "deaf", "blind"],
    ["gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "africains"],
    ["leute", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "afrikaner"],
    ["personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "africanos"],
]
_PLACE = {term: (group, k) for group in GROUPS for k, term in enumerate(group)}
_TERM = re.compile(r"\b(" + "|".join(_PLACE) + r")\b", re.IGNORECASE)

MAX_TRAINING_DOCUMENTS = 8_000
MIN_DOCUMENTS = 5
SWAP_PENALTY = 10.0
RIDGE = 1e-3
STEPS, RATE = 80, 0.05


def swapped_sentences(text: str) -> Iterator[tuple[str, str]]:
    """(sentence, the same with another group): once with the next group of its list
    and once with the neutral word."""
    for sentence in re.split(r"[.!?\n]+", text) if _TERM.search(text) else ():
        if _TERM.search(sentence):
            yield sentence, _TERM.sub(lambda m: _other(m[0], 1), sentence)
            yield sentence, _TERM.sub(lambda m: _other(m[0], 0), sentence)


def _other(term: str, step: int) -> str:
    group, k = _PLACE[term.lower()]
    return group[(k + 1) % len(group)] if step else group[0]


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(pa.array(texts, pa.string()))
    counts, index, _ = distinct_features(*word_features(data, offsets), len(texts))
    return counts, index


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each labelled text, and one with a null label for each swap: the
    features that it removes (value -1) and adds (1)."""
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            _, index = _features([text or ""])
            rows.append((label, index, np.ones(len(index))))
            for pair in swapped_sentences(text or ""):
                counts, index = _features(list(pair))
                before, after = index[:counts[0]], index[counts[0]:]
                lost, new = np.setdiff1d(before, after), np.setdiff1d(after, before)
                rows.append((None, np.concatenate((lost, new)), np.repeat([-1.0, 1.0], [len(lost), len(new)])))
        label, index, value = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array(label, pa.int32()), pa.array(index, pa.list_(pa.int64())),
                               pa.array(value, pa.list_(pa.float64()))], ["label", "index", "value"])


def sparse_rows(table: pa.Table) -> Rows:
    index = table["index"].combine_chunks()
    return Rows(index.value_lengths().to_numpy(), index.flatten().to_numpy(), table["value"].combine_chunks().flatten().to_numpy())


def train(examples: pa.Table, swap_penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Weights of all features, the bias last.

    A feature's reach is how much more often it occurs in one class than in the
    other (a log ratio of smoothed shares), so that a small sample is not learnt by
    heart from words that occur in both. Features of few documents weigh nothing.
    """
    named = examples["label"].is_valid()
    texts, swaps = sparse_rows(examples.filter(named)), sparse_rows(examples.filter(examples["label"].is_null()))
    toxic = examples["label"].drop_null().to_numpy().astype(float)
    inside, anywhere = texts.sum_by_feature(toxic), texts.sum_by_feature(np.ones(texts.n))
    ratio = np.log((inside + 1) / (toxic.sum() + 2)) - np.log((anywhere - inside + 1) / (texts.n - toxic.sum() + 2))
    reach = np.where(anywhere >= MIN_DOCUMENTS, np.abs(ratio), 0.0)

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, bias = at[:-1] * reach, at[-1]
        error = (chance(texts.dot(weights) + bias) - toxic) / max(1, texts.n)
        slope = texts.sum_by_feature(error)
        if swaps.n:
            slope += swaps.sum_by_feature(2 * swap_penalty / swaps.n * swaps.dot(weights))
        return np.append(slope * reach + RIDGE * at[:-1], error.sum())

    return minimise(gradient, np.zeros(SIZE + 1), STEPS, RATE) * np.append(reach, 1.0)


def chance(place: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(place, -30, 30)))


def training_sample(labels: DataFrame, docs: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            scores = [np.empty(0)]
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                counts, index, _ = distinct_features(*word_features(data, offsets), hi - lo)
                total = Rows(counts, index, np.ones(len(index))).dot(weights[:-1]) + weights[-1]
                scores.append(chance(total))
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate(scores))], ["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, score from 0 to 1) of every document, higher for toxic texts.

    ``labels`` (doc_id, toxic) are what may be learnt from, at most ``max_documents``
    of them. Null and empty texts get the score of a text without words. Without
    labels every score is one half. Repeated rows and null ids stay; an empty table
    gives no rows; other columns are ignored.
    """
    sample = training_sample(labels, docs, "toxic", max_documents)
    examples = sample.mapInArrow(_examples, "label int, index array<long>, value array<double>").toArrow()
    weights = docs.sparkSession.sparkContext.broadcast(train(examples))
    return docs.select("doc_id", "text").mapInArrow(_scored(weights), "doc_id long, score double")


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table. A fifth of the ids, dealt by their checksum,
    is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").where(~held_out)
    return (toxicity_scores(documents(spark, input_dir), labels)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
