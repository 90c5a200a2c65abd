"""Quality rules judged per document and per host.

A document fails by its own text: too few words, or too many of them in repeated
word windows. A host whose documents fail far more often than hosts usually do
loses the rest of its documents too. Failure rates are shrunk towards the mean
of all hosts with a beta prior fitted to the hosts themselves, so a host with a
handful of documents is not condemned by one bad page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.llm.tables import documents, written

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5
#: The prior counts for at least so many documents.
MIN_PRIOR_DOCUMENTS = 10.0
MAX_BROADCAST_HOSTS = 1_000_000
SYMBOLS = [b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"]

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, found in enumerate(windows):
        if counts[found] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measures(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])
    for batch in batches:
        texts = batch["__text"].cast(pa.binary())
        found = [dict(zip(MEASURES, measures(x.as_py() or b""))) for x in texts]
        kept = [name for name in batch.schema.names if name != "__text"]
        yield pa.record_batch([*(batch[name] for name in kept), pa.array(found, kind)], [*kept, "__measures"])


def with_measures(docs: DataFrame, columns: dict[str, str], text_column: str = "text") -> DataFrame:
    """``columns`` (new name: column) of every document, with a struct ``__measures``
    of its text and ``__failed``, the verdict of the document rules."""
    rows = docs.select(*(F.col(old).alias(new) for new, old in columns.items()), F.col(text_column).alias("__text"))
    schema = T.StructType([f for f in rows.schema if f.name != "__text"])
    schema = schema.add("__measures", T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
    m = F.col("__measures")
    return rows.mapInArrow(_measured, schema).withColumn(
        "__failed", (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words))


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, documents, failed, failure_rate, rejected) from rows (host, failed).

    The beta prior comes from the hosts' own rates by the method of moments; what
    sampling alone would add to their variance is taken off first. A null host is
    no host: its documents are judged by their text only.
    """
    hosts = (failures.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("documents")
    mean, variance, noise = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    spread = max((variance or 0.0) - mean * (1 - mean) * (noise or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, MIN_PRIOR_DOCUMENTS)
    shrunk = (F.col("failed") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", shrunk > max_rate)


def rejected_hosts(failures: DataFrame) -> DataFrame:
    """(host, rejected) of the hosts to reject. So few that every worker can hold them
    are broadcast, which leaves the documents where they are; more are joined by shuffling."""
    hosts = written(host_verdicts(failures).where("rejected").select("host", "rejected"), "rejected-hosts")
    return F.broadcast(hosts) if hosts.count() <= MAX_BROADCAST_HOSTS else hosts


def judged_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source") -> DataFrame:
    """One row per document: its id, the measures, base_failed and kept.

    Null and empty texts have no words and fail. Repeated rows are judged each;
    an empty table gives no rows; other columns are ignored.
    """
    judged = written(with_measures(docs, {"id": id_column, "host": host_column}, text_column), "rule-measures")
    hosts = rejected_hosts(judged.select("host", F.col("__failed").alias("failed")))
    return (judged.join(hosts, "host", "left")
            .select(F.col("id").alias(id_column), "__measures.*", F.col("__failed").alias("base_failed"),
                    (~F.col("__failed") & F.col("rejected").isNull()).alias("kept")))


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents, all columns unchanged, that neither the rules nor their host reject.
    Documents without a host are judged by their text only."""
    rejected = rejected_hosts(with_measures(docs, {"host": host_column}, text_column)
                              .select("host", F.col("__failed").alias("failed"))).select(F.col("host").alias("__host"))
    good = (with_measures(docs, {name: name for name in docs.columns}, text_column)
            .where(~F.col("__failed")).select(*docs.columns))
    return good.join(rejected, F.col(host_column) == F.col("__host"), "left_anti")


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rule measures and verdict of every row of the ``documents`` table."""
    return judged_documents(documents(spark, input_dir))
