"""Removing passages that repeat anywhere in a corpus, by sorting suffixes.

Where a string of LENGTH bytes stands twice, so does the hash of its smallest
GRAM-byte part, the string's anchor. Hence only strings whose anchor occurs again
need sorting, and only against strings with the same anchor. For each such anchor
a fragment of text travels that holds all strings around it. Within a task the
suffixes that begin those strings are merge-sorted: prefix hashes and a binary
search give the common extension of two suffixes, so a comparison takes a few
steps whatever they share. Equal neighbours are then compared byte by byte.

Equal texts are folded into one row first. Equal fragments of a block of texts travel
once, and where they meet again one of them stays to be sorted, for all. An anchor with
very many different fragments is split: each of its strings goes to where its equals go.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.arrays import chunks, flat_bytes, gathered, mixed, powers, prefix_hashes, span_hashes, text_chunks, INVERSE
from claimwise.llm.spans import distinct_spans
from claimwise.llm.tables import documents, written
from claimwise.session import scratch_path

LENGTH = 200
GRAM = 64
#: Fragments of one anchor up to which they are sorted together, however they differ.
MAX_TOGETHER = 20_000
#: More than that are still sorted together if they are few different ones. Each leaves one
#: of 64 marks; with fewer marks than this, they are some hundreds at most.
MANY_MARKS = 64
#: Bytes of one anchor's fragments after which equal ones are folded.
HOLD_BYTES = 8 << 20
SORT_BYTES = 2 << 20
SORT_SUFFIXES = 200_000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH,
            gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, positions, first starts, last starts): every string of ``length`` bytes
    within a text belongs to one anchor; those of an anchor start side by side."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none
    sums = prefix_hashes(data)
    at = np.arange(len(data) - gram + 1)
    keys = mixed(span_hashes(sums, at, at + gram))
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    window, size = length - gram + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(data) - length + 1], least[window - size:])
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:len(least)], dtype=np.int8))
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(anchor) else none
    return keys[anchor[new]], anchor[new], starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else none


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` bytes that the suffixes at ``a`` and ``b`` share, by a binary
    search over prefix hashes."""
    inverse = powers(INVERSE, len(sums))
    shared = np.zeros(len(a), np.int64)
    step = 1 << most.bit_length() - 1
    while step:
        x, y = a + shared, b + shared
        fits = shared + step <= most
        x_end, y_end = np.where(fits, x + step, x), np.where(fits, y + step, y)
        same = fits & ((sums[x_end] - sums[x]) * inverse[x] == (sums[y_end] - sums[y]) * inverse[y])
        shared[same] += step
        step >>= 1
    return shared


def sorted_suffixes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes by group (given in order), then by their first ``length``
    bytes: a merge sort of all groups at once."""
    n = len(starts)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(first, n))
    base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    order, width = np.arange(n), 1
    padded = np.append(data, np.uint8(0))
    while width < sizes.max(initial=0):
        place = np.arange(n) - base
        run = place // width
        other = base + (run ^ 1) * width
        low = np.minimum(other, base + size)
        high = np.minimum(other + width, base + size)
        begin, left = low.copy(), (run & 1) == 0
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            a, b = starts[order[open_]], starts[order[middle]]
            shared = common_extension(sums, a, b, length)
            equal = shared == length
            after = np.where(equal, ~left[open_], padded[np.where(equal, a, a + shared)] > padded[np.where(equal, b, b + shared)])
            low[open_[after]] = middle[after] + 1
            high[open_[~after]] = middle[~after]
        target = base + (run & ~1) * width + place % width + (low - begin)
        merged = np.empty(n, np.int64)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def _verified(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the strings at ``a`` and ``b`` are equal byte by byte. Pairs that move on
    together are compared as one stretch; if a stretch differs, each pair by itself."""
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(a) != 1) | (np.diff(b) != 1)))) if len(a) else np.empty(0, np.int64)
    pairs = np.diff(np.append(new, len(a)))
    spans, equal = pairs + length - 1, np.ones(len(a), bool)
    for lo, hi in chunks(spans):
        x, y = gathered(a[new[lo:hi]], spans[lo:hi]), gathered(b[new[lo:hi]], spans[lo:hi])
        if not np.array_equal(data[x], data[y]):
            for k in range(new[lo], new[hi] if hi < len(new) else len(a)):
                equal[k] = np.array_equal(data[a[k]:a[k] + length], data[b[k]:b[k] + length])
    out = np.empty(len(a), bool)
    out[order] = equal
    return out


def repeated_starts(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which strings, of ``length`` bytes from ``starts`` on, occur again in their group;
    strings of a group stand together. Sorts some groups at a time."""
    sums = prefix_hashes(data)
    edges = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)) if len(group) else group
    found = [_repeated(data, sums, starts[edges[lo - 1] if lo else 0:edges[hi - 1]],
                       group[edges[lo - 1] if lo else 0:edges[hi - 1]], length)
             for lo, hi in chunks(np.diff(edges, prepend=0), SORT_SUFFIXES)]
    return np.concatenate([np.empty(0, bool), *found])


def _repeated(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    repeated = np.zeros(len(starts), bool)
    order = sorted_suffixes(data, sums, starts, group, length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(group[a] == group[b])
    near = near[common_extension(sums, starts[a[near]], starts[b[near]], length) == length]
    near = near[_verified(data, starts[a[near]], starts[b[near]], length)]
    repeated[a[near]] = repeated[b[near]] = True
    return repeated


def _anchor_keys(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in text_chunks(batch["text"]):
                keys, at, first, last = anchors(data, offsets, length)
                row = lo + np.searchsorted(offsets, at, "right") - 1
                mark = np.uint64(1) << (mixed(span_hashes(prefix_hashes(data), first, last + length)) & np.uint64(63))
                yield pa.record_batch([batch["tid"].take(pa.array(row)), pa.array(keys.view(np.int64)), pa.array(mark.view(np.int64))],
                                      ["tid", "key", "mark"])
    return run


#: A fragment of text, where its anchor stands in it, and where it stands in texts.
FRAGMENTS = "key long, fragment binary, anchor int, tids array<binary>, starts array<long>"
PLACES = pa.schema([("key", pa.int64()), ("fragment", pa.binary()), ("anchor", pa.int32()),
                    ("tids", pa.list_(pa.binary())), ("starts", pa.list_(pa.int64()))])


def _fragments(length: int):
    """The text around every anchor that occurs again; around those with very many different
    fragments, each string by itself under its own hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                keys, at, first, last = anchors(data, offsets, length)
                sums = prefix_hashes(data)
                row = np.searchsorted(offsets, at, "right") - 1
                own = wanted.slice(lo, hi - lo)
                pairs = own.flatten()
                listed = np.repeat(np.arange(hi - lo), own.value_lengths().to_numpy())
                listed = mixed(pairs.field("key").to_numpy().view(np.uint64) + listed.astype(np.uint64))
                order = np.argsort(listed)
                here = mixed(keys + row.astype(np.uint64))
                found = np.minimum(np.searchsorted(listed[order], here), len(listed) - 1)
                again = listed[order][found] == here
                common = again & pairs.field("common").to_numpy(zero_copy_only=False)[order][found]
                few = again & ~common
                yield from _folded(data, sums, keys[few], first[few], last[few] + length, at[few], row[few],
                                   batch["tid"].slice(lo, hi - lo), offsets)
                strings = last[common] + 1 - first[common]
                begin = gathered(first[common], strings)
                for k in range(0, len(begin), SORT_SUFFIXES):
                    a = begin[k:k + SORT_SUFFIXES]
                    yield from _folded(data, sums, mixed(span_hashes(sums, a, a + length)), a, a + length, a,
                                       np.repeat(row[common], strings)[k:k + SORT_SUFFIXES], batch["tid"].slice(lo, hi - lo), offsets)
    return run


def _folded(data: np.ndarray, sums: np.ndarray, key: np.ndarray, begin: np.ndarray, end: np.ndarray, at: np.ndarray,
            text: np.ndarray, tids: pa.Array, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each distinct fragment with all its places in these texts."""
    anchor = at - begin
    codes, firsts = distinct_spans(data, begin, end, mixed(span_hashes(sums, begin, end) + anchor.astype(np.uint64)), anchor)
    order = np.argsort(codes, kind="stable")
    places = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=len(firsts)))))
    sizes = (end - begin)[firsts]
    for a, b in chunks(sizes):
        cuts = np.concatenate(([0], np.cumsum(sizes[a:b]))).astype(np.int32)
        joined = data[gathered(begin[firsts[a:b]], sizes[a:b])]
        own = order[places[a]:places[b]]
        edges = pa.array((places[a:b + 1] - places[a]).astype(np.int32))
        yield pa.record_batch([
            pa.array(key[firsts[a:b]].view(np.int64)),
            pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts), pa.py_buffer(joined)]),
            pa.array(anchor[firsts[a:b]].astype(np.int32)),
            pa.ListArray.from_arrays(edges, tids.take(pa.array(text[own]))),
            pa.ListArray.from_arrays(edges, pa.array(begin[own] - offsets[text[own]]))], PLACES.names)


def _alike(rows: pa.Table) -> np.ndarray:
    """Whether each row but the first has the fragment of the row before."""
    keys, anchor = rows["key"].to_numpy(), rows["anchor"].to_numpy()
    data, offsets = flat_bytes(rows["fragment"].combine_chunks())
    sizes = np.diff(offsets)
    like = (keys[1:] == keys[:-1]) & (sizes[1:] == sizes[:-1]) & (anchor[1:] == anchor[:-1])
    for at in np.flatnonzero(like):
        like[at] = data[offsets[at]:offsets[at + 1]].tobytes() == data[offsets[at + 1]:offsets[at + 2]].tobytes()
    return like


def _merged_spans(tids: pa.Array, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Spans of a text that overlap or touch become one."""
    text = tids.dictionary_encode()
    number = text.indices.to_numpy()
    order = np.lexsort((low, number))
    number, low, high = number[order], low[order], high[order]
    # Texts stand one after the other, so that a running maximum never reaches the next.
    base = number.astype(np.int64) << 40
    reach = np.maximum.accumulate(base + high) if len(high) else high
    new = np.flatnonzero(np.concatenate(([True], (base + low)[1:] > reach[:-1]))) if len(high) else np.empty(0, np.int64)
    stop = np.append(new[1:], len(high))[:len(new)] - 1
    return pa.record_batch([text.dictionary.take(pa.array(number[new])), pa.array(low[new]), pa.array(reach[stop] - base[new])],
                           ["tid", "low", "high"])


def _repeats(length: int):
    """Spans of each text that occur again, from fragments sorted by key and content."""
    enough, hold = SORT_BYTES, HOLD_BYTES

    def fold(rows: pa.Table) -> tuple[pa.Table, pa.RecordBatch | None]:
        """Keeps one of several equal fragments. Their texts lose them whole; the one that
        stays has two places in no text, to say that it is repeated."""
        new = np.concatenate(([True], ~_alike(rows)))
        firsts, distinct = np.flatnonzero(new), np.cumsum(new) - 1
        if len(firsts) == len(new):
            return rows, None
        gone = np.bincount(distinct)[distinct] > 1
        out = rows.filter(pa.array(gone)).combine_chunks()
        counts = pc.list_value_length(out["starts"]).to_numpy()
        tids, start = pc.list_flatten(out["tids"]).combine_chunks(), pc.list_flatten(out["starts"]).to_numpy()
        size = np.repeat(pc.binary_length(out["fragment"]).to_numpy(), counts)
        real = start >= 0
        spans = _merged_spans(tids.filter(pa.array(real)), start[real], start[real] + size[real])
        kept = rows.take(pa.array(firsts))
        several = pa.array(gone[firsts])
        for name, value in (("tids", [b"", b""]), ("starts", [-1, -1])):
            column = pc.if_else(several, pa.scalar(value, PLACES.field(name).type), kept[name])
            kept = kept.set_column(kept.schema.get_field_index(name), name, column)
        return kept.combine_chunks(), spans

    def close(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        keys, anchor = rows["key"].to_numpy(), rows["anchor"].to_numpy()
        counts = pc.list_value_length(rows["starts"]).to_numpy()
        data, offsets = flat_bytes(rows["fragment"].combine_chunks())
        sizes = np.diff(offsets)
        # Equal fragments stand side by side; the first of them is sorted for all.
        new = np.concatenate(([True], ~_alike(rows)))
        distinct = np.cumsum(new) - 1
        firsts = np.flatnonzero(new)
        several = np.bincount(distinct, counts) > 1
        strings = sizes[firsts] - length + 1
        begin = gathered(offsets[firsts], strings)
        piece = np.repeat(np.arange(len(firsts)), strings)
        # Strings can only be equal where their anchors stand at the same distance.
        distance = (offsets[firsts] + anchor[firsts])[piece] - begin
        key_number = np.cumsum(np.concatenate(([True], keys[firsts][1:] != keys[firsts][:-1]))) - 1
        alone = np.bincount(key_number)
        pick = np.flatnonzero((alone[key_number] > 1)[piece])
        group = key_number[piece[pick]] * (length + 1) + distance[pick]
        order = np.argsort(group, kind="stable")
        repeated = several[piece]
        again = repeated_starts(data, begin[pick][order], group[order], length)
        repeated[pick[order]] |= again
        # Runs of repeated starts within each distinct fragment, then for each of its places.
        edge = np.flatnonzero(repeated & np.concatenate(([True], ~repeated[:-1] | (piece[1:] != piece[:-1]))))
        stop = np.flatnonzero(repeated & np.concatenate((~repeated[1:] | (piece[1:] != piece[:-1]), [True])))
        where = offsets[firsts][piece[edge]]
        low, high = begin[edge] - where, begin[stop] - where + length
        runs = np.bincount(piece[edge], minlength=len(firsts))
        first_run = np.cumsum(runs) - runs
        start = pc.list_flatten(rows["starts"]).to_numpy()
        of_place = np.repeat(distinct, counts)
        of_place[start < 0] = -1
        place = np.repeat(np.arange(len(start)), np.where(start < 0, 0, runs[of_place]))
        real = start >= 0
        run = gathered(first_run[of_place[real]], runs[of_place[real]])
        tids = pc.list_flatten(rows["tids"]).combine_chunks()
        return _merged_spans(tids.take(pa.array(place)), start[place] + low[run], start[place] + high[run])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, most = [], 0, hold
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                held.append(part)
                size += part.nbytes
                if size < enough:
                    continue
                rows = pa.Table.from_batches(held)
                keys = rows["key"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield close(rows.slice(0, cut))
                    rows, most = rows.slice(cut).combine_chunks(), hold
                elif size >= most:
                    rows, spans = fold(rows)
                    if spans is not None:
                        yield spans
                    most = max(hold, 2 * rows.nbytes)
                else:
                    continue
                held, size = rows.to_batches(), rows.nbytes
        if held:
            yield close(pa.Table.from_batches(held))
        # The worker lives on for other tasks.
        del held
        pa.default_memory_pool().release_unused()
    return run


def text_id(text_column: str) -> "F.Column":
    """Names a text by 128 bits: with 64, some of ten billion texts would share a name."""
    return F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit("")).cast("binary")))


def repeated_spans(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """(tid, copies, text, spans) of every distinct text; ``spans`` are its stretches,
    perhaps overlapping, covered by strings of ``length`` bytes that occur again in
    it or in another text."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"distinct_texts_{uuid.uuid4().hex[:12]}"
    (docs.select(text_id(text_column).alias("tid"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
     .groupBy("tid").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
     .write.bucketBy(parts, "tid").option("compression", "zstd").option("path", scratch_path(spark, "distinct-texts"))
     .saveAsTable(name))
    texts = spark.table(name)
    keys = texts.select("tid", "text").mapInArrow(_anchor_keys(length), "tid binary, key long, mark long")
    # Stored, so that the join below can split a key that very many texts share.
    again = written(keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_or("mark").alias("marks")).where("n > 1"), "repeated-anchors")
    common = (F.col("n") > MAX_TOGETHER) & (F.bit_count("marks") >= MANY_MARKS)
    wanted = (keys.select("tid", "key").join(again.select("key", common.alias("common")), "key").groupBy("tid")
              .agg(F.collect_set(F.struct("key", "common")).alias("wanted")))
    fragments = texts.select("tid", "text").join(wanted, "tid").mapInArrow(_fragments(length), FRAGMENTS)
    found = (fragments.repartition(parts, "key").sortWithinPartitions("key", "anchor", "fragment")
             .mapInArrow(_repeats(length), "tid binary, low long, high long"))
    spans = found.groupBy("tid").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return texts.join(spans, "tid", "left")


def covered(text: bytes, copies: int, spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """The maximal runs to remove from a text."""
    if copies > 1 and len(text) >= length:
        return [(0, len(text))]
    runs: list[tuple[int, int]] = []
    for low, high in sorted((x["low"], x["high"]) for x in spans or ()):
        if runs and low <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(high, runs[-1][1]))
        else:
            runs.append((low, high))
    return runs


def _cut(length: int, changed_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tid, text, copies, spans in zip(*(batch[name] for name in ("tid", "text", "copies", "spans"))):
                text = text.as_py().encode()
                runs = covered(text, copies.as_py(), spans.as_py(), length)
                if changed_only and not runs:
                    continue
                ends = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((tid.as_py(), len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if changed_only else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["tid", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


CUT = "tid binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def removed_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: (id, n_bytes, n_removed, n_spans, kept_sha256) after every
    byte is removed that lies in a string of ``length`` bytes occurring elsewhere.

    Texts are judged as they came, so each copy of a passage goes. Null and short
    texts lose nothing. Repeated rows are copies of each other; null ids stay; an
    empty table gives no rows; other columns are ignored.
    """
    cut = repeated_spans(docs, text_column, length).mapInArrow(_cut(length, False), CUT).drop("kept")
    rows = docs.select(F.col(id_column), text_id(text_column).alias("tid"))
    return rows.join(cut, "tid").drop("tid")


def without_repeats(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents with those bytes removed from their texts (and what is left of a
    character that a removal cuts in two); all other columns are unchanged."""
    changed = repeated_spans(docs, text_column, length).mapInArrow(_cut(length, True), CUT)
    changed = changed.select(F.col("tid").alias("__tid"), F.col("kept").alias("__kept"))
    joined = docs.join(changed, text_id(text_column) == F.col("__tid"), "left")
    return joined.withColumn(text_column, F.coalesce("__kept", F.col(text_column))).select(*docs.columns)


def document_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repeated passages of 200 bytes or more in the ``documents`` table."""
    return removed_repeats(documents(spark, input_dir))
