"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept, written as Parquet in
between. All but the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.bpe import default_tokenizer
from claimwise.llm.exact_dedup import exact_duplicates, normalised
from claimwise.llm.packing import packed_documents
from claimwise.llm.quality_rules import keep_good_documents
from claimwise.llm.simhash import keep_one_per_group
from claimwise.llm.suffix_dedup import without_repeats
from claimwise.llm.tables import documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the text rules or their host's record reject."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts: the newest, by its id. Text and id
    together name that row, as ids may be missing or repeated in raw data."""
    kept = exact_duplicates(docs, keep="largest").where("kept")
    kept = kept.select(F.concat_ws(":", "text_sha256", "doc_id").alias("__row"))
    row = F.concat_ws(":", F.sha2(normalised("text").cast("binary"), 256), "doc_id")
    return (docs.withColumn("__row", row).join(kept, "__row", "left_semi")
            .dropDuplicates(["__row"]).select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages that repeat out of the texts."""
    return without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("suffix-array dedup", passage_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
