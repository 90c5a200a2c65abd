"""Credentials left in texts: found by rules, and by the formats they are written in.

Rules find values that a keyword announces, access keys and long hexadecimal strings.
What they find is labelled data: per kind, a prefix tree of such values is folded into
a probabilistic automaton by merging states whose continuations do not differ
significantly. Every other long run of credential characters is then scored by how much
likelier one of these automata writes it than the automata of ordinary runs do: of words,
of numbers and of names made of parts, such as hosts. Other runs that mix letters and
digits may be credentials themselves, so no automaton learns from them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.tables import documents, written

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"

#: The keyword rule works on text with A-Z lower-cased.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
LEAST_VALUE = 6
#: Shorter runs say too little about their format.
RUN = re.compile(rb"[A-Za-z0-9+/_.=-]{16,}")

#: Values per kind from which its automaton is learnt, and their greatest length.
EXAMPLES = 1000
LONGEST_EXAMPLE = 256
#: Chance of keeping two states apart that behave alike.
ALPHA = 0.05
#: How much likelier a run must be as a credential than as an ordinary run.
ODDS = 1000.0


class Automaton:
    """A probabilistic automaton: states with counted continuations."""

    def __init__(self, values: list[bytes]):
        self.moves: list[dict[int, int]] = [{}]
        self.times: list[dict[int, int]] = [{}]
        self.visits, self.ends = [0], [0]
        for value in values:
            state = 0
            for letter in value:
                self.visits[state] += 1
                self.times[state][letter] = self.times[state].get(letter, 0) + 1
                if letter not in self.moves[state]:
                    self.moves[state][letter] = len(self.moves)
                    self.moves.append({})
                    self.times.append({})
                    self.visits.append(0)
                    self.ends.append(0)
                state = self.moves[state][letter]
            self.visits[state] += 1
            self.ends[state] += 1
        self._merge_alike()

    def _alike(self, a: int, b: int) -> bool:
        """Whether chance explains how the continuations of two states differ."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            n, m = self.visits[a], self.visits[b]
            most = math.sqrt(math.log(2 / ALPHA) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for letter in self.times[a].keys() | self.times[b].keys():
                if abs(self.times[a].get(letter, 0) / n - self.times[b].get(letter, 0) / m) > most:
                    return False
                if letter in self.moves[a] and letter in self.moves[b]:
                    open_.append((self.moves[a][letter], self.moves[b][letter]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        open_ = [(into, tree)]
        while open_:
            into, tree = open_.pop()
            self.visits[into] += self.visits[tree]
            self.ends[into] += self.ends[tree]
            for letter, times in self.times[tree].items():
                self.times[into][letter] = self.times[into].get(letter, 0) + times
            for letter, state in self.moves[tree].items():
                if letter in self.moves[into]:
                    open_.append((self.moves[into][letter], state))
                else:
                    self.moves[into][letter] = state

    def _merge_alike(self) -> None:
        """Compares each state next to the settled ones with these, the latest first."""
        settled, members = [0], {0}
        while True:
            edges = [(self.visits[to], state, letter) for state in settled
                     for letter, to in self.moves[state].items() if to not in members]
            if not edges:
                break
            _, state, letter = max(edges)
            new = self.moves[state][letter]
            like = next((old for old in reversed(settled) if self._alike(old, new)), None)
            if like is None:
                settled.append(new)
                members.add(new)
            else:
                self.moves[state][letter] = like
                self._fold(like, new)
        number = {state: k for k, state in enumerate(settled)}
        self.moves = [{letter: number[to] for letter, to in self.moves[state].items()} for state in settled]
        self.times = [self.times[state] for state in settled]
        self.visits = [self.visits[state] for state in settled]
        self.ends = [self.ends[state] for state in settled]

    def log_likelihood(self, value: bytes) -> float:
        """Unseen continuations get a share of one visit and lead to the first state."""
        state, total, share = 0, 0.0, 1 / (len(ALPHABET) + 1)
        for letter in value:
            total += math.log((self.times[state].get(letter, 0) + share) / (self.visits[state] + 1))
            state = self.moves[state].get(letter, 0)
        return total + math.log((self.ends[state] + share) / (self.visits[state] + 1))


def rule_spans(raw: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, kind number, end, value) of what the rules find, in bytes."""
    found = [(m.start(), 0, m.end(), raw[m.start(1):m.end(1)]) for m in ASSIGN.finditer(raw.lower())
             if m.end(1) - m.start(1) >= LEAST_VALUE]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), m.group()) for m in pattern.finditer(raw)]
    return sorted(found)


def other_runs(raw: bytes, spans: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int, bytes]]:
    """The runs that no rule touches, in the same form."""
    found, at, reached = [], 0, 0
    for m in RUN.finditer(raw):
        while at < len(spans) and spans[at][0] < m.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= m.start():
            found.append((m.start(), 3, m.end(), m.group()))
    return found


SPANS = "array<struct<kind:string,start:long,end:long,value:string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            spans = rule_spans(raw)
            spans = sorted(spans + other_runs(raw, spans))
            if spans and not raw.isascii():
                before = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
                spans = [(int(before[start]), kind, int(before[end]), value) for start, kind, end, value in spans]
            rows.append([{"kind": KINDS[kind], "start": start, "end": end, "value": value.decode()}
                         for start, kind, end, value in spans])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        yield pa.record_batch([batch["id"], pa.array(rows, kind)], ["id", "spans"])


def format_automata(found: DataFrame) -> tuple[list[Automaton], list[Automaton]]:
    """(automata of credentials, of ordinary runs), one per kind of ``found.spans``.

    Each learns from at most EXAMPLES distinct values, those with the smallest hashes.
    """
    span = found.select(F.explode("spans").alias("s")).select("s.kind", "s.value")
    makeup = (F.when(F.col("kind") != "format", F.col("kind")).when(~F.col("value").rlike("[0-9]"), "word")
              .when(~F.col("value").rlike("[A-Za-z]"), "number").when(F.col("value").rlike("[./_-]"), "name"))
    value = (span.where(F.length("value") <= LONGEST_EXAMPLE).select(makeup.alias("kind"), "value")
             .where("kind is not null").distinct())
    first = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    examples: dict[str, list[bytes]] = {}
    for row in sorted(value.withColumn("place", first).where(F.col("place") <= EXAMPLES).collect()):
        examples.setdefault(row.kind, []).append(row.value.encode())
    automata = {kind: Automaton(values) for kind, values in examples.items()}
    return ([automaton for kind, automaton in automata.items() if kind in KINDS],
            [automaton for kind, automaton in automata.items() if kind not in KINDS])


def looks_like_credential(value: bytes, credentials: list[Automaton], ordinary: list[Automaton]) -> bool:
    """Without labelled values there is nothing to compare with."""
    if not credentials:
        return False
    best = [max(automaton.log_likelihood(value) for automaton in automata) for automata in (credentials, ordinary)]
    return best[0] - best[1] > math.log(ODDS)


def credential_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, spans), a list of (kind, start, end, value) by start.

    Positions count characters, the end excluded. Kinds "assign", "access" and "hex" come
    from rules, "format" from the learnt formats; these never overlap the others. Texts of
    any length are read whole. Null and empty texts have no spans; repeated rows and null
    ids stay; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = written(texts.mapInArrow(_scan, f"id {id_type}, spans {SPANS}"), "credential-candidates")
    automata = format_automata(found)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s for s in own if s["kind"] != "format" or looks_like_credential(s["value"].encode(), *automata)]
                     for own in batch["spans"].to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(spans, batch["spans"].type)], ["id", "spans"])

    return found.mapInArrow(pick, found.schema).withColumnRenamed("id", id_column)


def document_credentials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credentials in the ``documents`` table: how many each rule finds, a digest of
    their places, and the places of all, without their values."""
    found = credential_spans(documents(spark, input_dir))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    ruled = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", *counts, F.sha2(places(ruled).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
