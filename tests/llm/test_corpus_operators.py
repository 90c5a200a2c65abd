"""Corpus operators against brute-force versions, exact round trips and held-out
accuracy. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimwise.llm import (bpe, exact_dedup, language_model, ordinal_quality, packing, quality_rules, simhash,
                           suffix_dedup, toxicity, warc)

SCHEMA = "doc_id long, text string, source string, kept string, fingerprint int, length int"
rng = random.Random(7)
PASSAGES = ["".join(rng.choices("ab cdé", k=rng.randrange(150, 400))) for _ in range(8)]
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(300)]
TEXTS = [None, "", " \n\t", "Same Text here", "same text here", "a" * 900, "x" * 5000, "don't <|endoftext|> stop  \n 12é²",
         *(" ".join(rng.choices(WORDS, k=rng.randrange(1, 90))) for _ in range(40)),
         *("".join(rng.choices(PASSAGES, k=rng.randrange(1, 4))) for _ in range(30))]
ROWS = [(k, text, f"host{k % 3}", "x", 1, 2) for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], None, None, None, None), (None, "no id", "h", "x", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates(docs):
    groups: dict = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(lower(text), []).append(doc_id)
    for keep, pick in (("smallest", min), ("largest", max)):
        want = []
        for doc_id, text, *_ in ROWS:
            own = groups[lower(text)]
            name = pick([i for i in own if i is not None], default=None)
            want.append((doc_id, name, len(own), doc_id == name, hashlib.sha256(lower(text).encode()).hexdigest()))
        got = [tuple(r) for r in exact_dedup.exact_duplicates(docs, keep=keep).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rules_and_hosts(spark, docs):
    got = {r.doc_id: r for r in quality_rules.judged_documents(docs).collect()}
    assert len(got) == len(TEXTS) + 1 and got[0].n_words == 0 and not got[0].kept
    assert quality_rules.repeated_words("a b c d e a b c d e f".encode().split()) == 10
    assert quality_rules.measures(b"x y\n#\n\nx y\nx y") [3] == 2
    bad = [(f"bad{h}" if k < 95 else f"bad{h}", k < 95) for h in range(2) for k in range(100)]
    good = [(f"good{h}", k < 3) for h in range(20) for k in range(50)] + [("tiny", True)]
    verdicts = quality_rules.host_verdicts(spark.createDataFrame(bad + good, "host string, failed boolean"))
    assert {r.host for r in verdicts.where("rejected").collect()} == {"bad0", "bad1"}


def test_close_words_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    keys, sizes = simhash.codeword_keys(words)
    for a in range(23):
        for b in range(a, 23):
            near, n = simhash.codeword_keys(words ^ (1 << a) ^ (0 if a == b else 1 << b))
            assert all(set(x[:i]) & set(y[:j]) for x, i, y, j in zip(keys.tolist(), sizes, near.tolist(), n))


def test_fingerprint_links_give_the_components_of_all_close_pairs(spark):
    pick = np.random.default_rng(2)
    prints = list({int(c) ^ sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 6), replace=False))
                   for c in pick.integers(0, 1 << 63, 12) for _ in range(25)})

    def components(pairs):
        name = {p: p for p in prints}

        def root(p):
            while name[p] != p:
                p = name[p]
            return p
        for a, b in pairs:
            name[root(a)] = root(b)
        return sorted(Counter(map(root, prints)).values())
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    want = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert components([(r.src % (1 << 64), r.dst % (1 << 64)) for r in links]) == components(want)


def test_near_duplicate_rows(docs):
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(ROWS)
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert {r.fingerprint for r in got if r.doc_id == 0} == {"0" * 16}


@pytest.mark.parametrize(("together", "marks", "hold"), [(20_000, 64, 2 << 20), (1, 1, 2 << 20), (20_000, 64, 1), (1, 1, 1)])
def test_repeated_passages(docs, monkeypatch, together, marks, hold):
    """Also with each string by itself, and with equal fragments folded at once."""
    for name, value in (("MAX_TOGETHER", together), ("MANY_MARKS", marks), ("HOLD_BYTES", hold), ("SORT_BYTES", hold)):
        monkeypatch.setattr(suffix_dedup, name, value)
    texts, size = [(row[1] or "").encode() for row in ROWS], suffix_dedup.LENGTH
    counts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    want = []
    for (doc_id, *_), text in zip(ROWS, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((doc_id, len(text), sum(gone), len(gone.replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.removed_repeats(docs).collect()), key=repr) == sorted(want, key=repr)


def test_tokens_and_packing(docs):
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in ROWS]
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = [(row[0], len(x), digest(np.array(x, "<u4").tobytes()), digest((row[1] or "").encode())) for row, x in zip(ROWS, ids)]
    assert sorted(map(tuple, bpe.token_digests(docs, path).collect()), key=repr) == sorted(want, key=repr)
    pieces = packing.packed_documents(docs, path, capacity=64).collect()
    own = {row[0]: [*x, packing.END_ID] for row, x in zip(ROWS, ids)}
    assert sum(p.length for p in pieces) == sum(len(x) + 1 for x in ids)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(own[p.doc_id][p.start:p.start + p.length], "<u4").tobytes())
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64 and len(sequences) <= 1.05 * sum(sequences.values()) / 64 + 1


def test_scores(docs):
    got = language_model.scored_documents(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = [[*lower(row[1]).encode().split(), None] for row in ROWS]
    counts = Counter(t for row, own in zip(ROWS, tokens) if row[0] is None or row[0] % 5 != 1 for t in own)
    n, v = sum(counts.values()), len(counts)
    base = {row[0]: sum(np.log10((counts[t] + .5) / (n + .5 * (v + 1))) for t in own) for row, own in zip(ROWS, tokens)}
    assert len(got) == len(ROWS)
    for r in got:
        assert r.base_score == pytest.approx(base[r.doc_id]) and r.train_tokens == n and r.score < 0


def test_chances_of_bigrams(spark):
    """Scores equal a model counted in plain Python, whose chances sum to one after every word."""
    own = random.Random(11)
    texts = [" ".join(own.choices(WORDS[:60], weights=range(60, 0, -1), k=own.randrange(30))) for _ in range(300)]
    rounded = lambda count: float(language_model.middle_of(language_model.steps_of(np.array([count])))[0])
    learnt = [["<s>", *text.split(), "</s>"] for k, text in enumerate(texts) if k % 4]
    words = Counter(word for text in learnt for word in text[1:])
    pairs = {pair: rounded(n) for pair, n in Counter(p for text in learnt for p in zip(text, text[1:])).items()}
    sums, followers = Counter(), Counter(first for first, _ in pairs)
    for (first, _), times in pairs.items():
        sums[first] += times

    def chance(first, word):
        share = (words[word] + 0.5) / (words.total() + 0.5 * (len(words) + 1))
        return float(language_model.chances(*np.array([[pairs.get((first, word), 0)], [sums[first]], [followers[first]], [share]]))[0])

    for first in ("<s>", *words, "never seen"):
        assert sum(chance(first, word) for word in (*words, "never seen")) == pytest.approx(1)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.scored_documents(rows, F.col("doc_id") % 4 == 0).collect()}
    want = [sum(np.log10(chance(*pair)) for pair in zip(["<s>", *text.split()], [*text.split(), "</s>"])) for text in texts]
    # A membership probe may wrongly succeed for about one bigram in a hundred.
    assert np.mean([abs(got[k] - score) < 0.02 * abs(score) for k, score in enumerate(want)]) > 0.97


def test_held_out_and_repeated_texts(spark):
    """Word order helps with texts not learnt from, and a text learnt twice is more likely than one learnt once."""
    own = random.Random(12)
    follow = {word: own.sample(WORDS, 5) for word in WORDS}

    def text():
        words = [own.choice(WORDS)]
        while len(words) < 80:
            words.append(own.choice(follow[words[-1]] if own.random() < 0.8 else WORDS))
        return " ".join(words)

    texts = [text() for _ in range(400)]
    odd = [" ".join(own.choices(WORDS, k=80)) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate([*texts, *odd, *odd[:20]])), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.scored_documents(rows, F.expr("doc_id < 80")).collect()}
    assert all(got[k].score > got[k].base_score for k in range(80))
    assert min(got[k].score for k in range(400, 420)) > max(got[k].score for k in range(420, 440))


def test_counts_come_back_from_the_filter():
    grams = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    counts = np.random.default_rng(4).geometric(0.05, 5000)
    found = language_model.middle_of(language_model.steps_in(language_model.filter_block(grams, counts), grams))
    assert np.mean(np.abs(found - counts) <= 0.25 * counts + 1) > 0.95


def test_ngrams_seen_once_count_in_a_large_vocabulary(spark):
    """Seven million different words, each always followed by the next."""
    docs = spark.range(7000).selectExpr("id doc_id", "array_join(sequence(id * 1000, id * 1000 + 999), ' ') text")
    scores = language_model.scored_documents(docs, F.lit(False))
    assert scores.where("n_known = 1001 and score / n_tokens > -1").count() == 7000


def test_swapping_groups_changes_little():
    insults, neutral = ["you idiot scum", "what a stupid moron"], ["a fine day", "see the river"]
    texts = [f"{rng.choice(insults)} {rng.choice(WORDS)}. those muslims are here" for _ in range(60)]
    texts += [f"{rng.choice(neutral)} {rng.choice(WORDS)}. people are here" for _ in range(60)]
    batch = pa.record_batch([pa.array(texts), pa.array([1] * 60 + [0] * 60, pa.int32())], ["text", "label"])
    examples = pa.Table.from_batches(list(toxicity._examples([batch])))
    gap = lambda weights: abs(np.diff([weights[np.unique(toxicity._features([w])[1])].sum() for w in ("muslims", "people")])[0])
    assert gap(toxicity.train(examples)) < 0.3 * gap(toxicity.train(examples, swap_penalty=0.0))


def test_held_out_accuracy(spark):
    folder = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    labels = spark.read.parquet(f"{folder}/sf0.1/labels.parquet")
    toxic = toxicity.document_toxicity(spark, f"{folder}/sf0.1").where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = toxic").count() > 0.95 * toxic.count()
    graded = ordinal_quality.document_grades(spark, f"{folder}/sf0.1").where("held_out").join(labels, "doc_id")
    assert graded.where("kept = (quality = 1)").count() > 0.97 * graded.count()


@pytest.mark.parametrize("range_bytes", [700, 1 << 24])
def test_archives_round_trip(spark, tmp_path, range_bytes):
    big = "".join(rng.choices("abcdef<>", k=3000))
    rows = [(1, "http://a/1", big), (2, "http://a b/2", big), (3, None, None), (4, "u", "small"), (5, "u", "small"), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert warc.write_archives(pages, str(tmp_path)) == len(rows)
    got = {r.record_id: r for r in warc.payload_digests(warc.read_archives(spark, str(tmp_path), range_bytes)).collect()}
    for page_id, _, html in rows:
        r, data = got[warc.record_id(page_id)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.refers_to == (warc.record_id(2) if html == big and page_id != 2 else None)


def test_empty_table(spark):
    none, path = spark.createDataFrame([], SCHEMA), bpe.default_tokenizer()
    for found in (exact_dedup.exact_duplicates(none), quality_rules.judged_documents(none), simhash.simhash_groups(none),
                  suffix_dedup.removed_repeats(none), bpe.token_digests(none, path), packing.packed_documents(none, path),
                  language_model.scored_documents(none, F.lit(False))):
        assert found.count() == 0


def test_measures_equal_a_plain_count():
    def plain(text: str) -> tuple[int, ...]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        repeated = sum(line in lines[:k] for k, line in enumerate(lines))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)

    own = random.Random(3)
    pieces = ["a", "b", "é", "#x", "<|>", " ", " ", "\x1c", " ", "\n", "\r\n", "\t", "\x0b", "\x0c"]
    for _ in range(600):
        text = "".join(own.choice(pieces) + own.choice([" ", " ", "\n", ""]) for _ in range(own.randrange(120)))
        assert quality_rules.measures(text.encode()) == plain(text)


def rated(own: random.Random, n: int = 240) -> list[tuple[int, str, int]]:
    """(id, text, grade): the higher the grade, the more of its words are from the first hundred."""
    return [(k, " ".join(own.choice(WORDS[:100] if own.random() < (k % 3) / 2 else WORDS[200:]) for _ in range(40)), k % 3)
            for k in range(n)]


def test_grades_equal_a_plain_sum(spark):
    """Expected grades from one batch equal those summed word by word."""
    rows = rated(random.Random(21))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    examples = pa.Table.from_batches(list(ordinal_quality._examples([
        pa.record_batch([pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.int32())], ["text", "label"])])))
    model = ordinal_quality.train(toxicity.sparse_rows(examples), examples["label"].to_numpy().astype(np.int64), 3)
    assert model.thresholds[0] < model.thresholds[1]

    def plain(text: str) -> float:
        words = text.encode().split()
        place = sum(model.weights[ordinal_quality.REPEATED] for a, b in zip(words, words[1:]) if a == b)
        for word in words:
            _, index, value = ordinal_quality.text_features(np.frombuffer(word, np.uint8), np.array([0, len(word)]))
            place += sum(model.weights[i] * v for i, v in zip(index, value))
        return sum(1 - 1 / (1 + np.exp(place / len(words) - cut)) for cut in model.thresholds)

    got = {r.doc_id: r.expected_grade for r in ordinal_quality.graded_documents(docs, docs.select("doc_id", "grade"), 3).collect()}
    assert np.mean([abs(got[k] - plain(text)) < 1e-3 for k, text, _ in rows]) == 1
    assert np.corrcoef([got[k] for k, *_ in rows], [grade for *_, grade in rows])[0, 1] > 0.9


def test_toxicity_equals_a_plain_sum(spark):
    rows = [(k, text, int(grade == 0)) for k, text, grade in rated(random.Random(22)) if grade != 1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    batch = pa.record_batch([pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.int32())], ["text", "label"])
    weights = toxicity.train(pa.Table.from_batches(list(toxicity._examples([batch]))))
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, docs.select("doc_id", "toxic")).collect()}
    for k, text, toxic in rows:
        place = weights[-1] + sum(weights[i] for i in set(toxicity._features([text])[1].tolist()))
        assert got[k] == pytest.approx(1 / (1 + np.exp(-place)), abs=1e-3)
        assert (got[k] > 0.5) == toxic


def test_classifiers_and_archives_of_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int, grade int")
    assert toxicity.toxicity_scores(none, none.select("doc_id", "toxic")).count() == 0
    assert ordinal_quality.graded_documents(none, none.select("doc_id", "grade"), 3).count() == 0
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path)) == 0
    assert warc.payload_digests(warc.read_archives(spark, str(tmp_path))).count() == 0


def test_a_text_of_several_megabytes(spark):
    """A very long text is read to its end, beside short ones."""
    long = " ".join(f"{k} {WORDS[k % 300]}" for k in range(300_000))
    docs = spark.createDataFrame([(1, "short", "a"), (2, long, "a"), (3, long + " Last", "a"), (4, long.upper(), "b")],
                                 "doc_id long, text string, source string")
    assert {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(docs, keep="largest").collect()} == {1: 1, 2: 4, 3: 3, 4: 4}
    assert {r.doc_id: r.n_words for r in quality_rules.judged_documents(docs).collect()} == {1: 1, 2: 600_000, 3: 600_001, 4: 600_000}
    assert {r.doc_id: r.n_tokens for r in language_model.scored_documents(docs, F.lit(False)).collect()} == {1: 2, 2: 600_001, 3: 600_002, 4: 600_001}
    decoded = {r.doc_id: r.decoded_sha256 for r in bpe.token_digests(docs, bpe.default_tokenizer()).collect()}
    assert decoded[3] == hashlib.sha256(f"{long} Last".encode()).hexdigest()
