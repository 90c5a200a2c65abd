"""The corpus pipeline over odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, host string"
rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(3, 9))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


LONG, PASSAGE = prose(400), prose(60)
CLEAN = {k: prose(rng.randrange(40, 120)) for k in range(10, 40)}
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "too short"), (5, "word " * 200),
        (6, LONG), (7, LONG.upper()), (8, LONG + " indeed"), (None, prose(80)), (None, LONG),
        (50, f"{prose(40)} {PASSAGE} {prose(40)}"), (51, f"{prose(50)} {PASSAGE} {prose(30)}"),
        *CLEAN.items(), (10, CLEAN[10])]


def run_stages(spark, docs):
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        kept[name] = docs
    return kept


def test_stages_keep_clean_documents_and_one_of_each_group(spark):
    docs = spark.createDataFrame([(k, text, "en", f"host{i % 4}" if i % 5 else None, len(text or ""), "x")
                                  for i, (k, text) in enumerate(ROWS)], SCHEMA)
    kept = run_stages(spark, docs)
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert ids["quality rules"] == {None, 6, 7, 8, 50, 51, *CLEAN}
    assert ids["exact dedup"] == {None, 7, 8, 50, 51, *CLEAN}
    assert kept["exact dedup"].count() == len(ids["exact dedup"])
    assert ids["SimHash near-dedup"] == {None, 7, 50, 51, *CLEAN}
    assert all(kept[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])
    texts = {r.doc_id: r.text for r in kept["suffix-array dedup"].collect()}
    assert PASSAGE not in texts[50] and PASSAGE not in texts[51]
    assert all(texts[k] == CLEAN[k] for k in CLEAN)
    assert ids["best-fit packing"] == ids["SimHash near-dedup"]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None)] * 3])
def test_stages_run_on_nothing(spark, rows):
    assert run_stages(spark, spark.createDataFrame(rows, SCHEMA))["best-fit packing"].count() == 0
