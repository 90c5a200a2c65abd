"""WARC archives: written with revisit records, read in byte ranges.

Archives are gzip files with one member per record. A reading task gets a byte
range of a file, looks for gzip magic, and takes a candidate for a record if its
first bytes decode to a WARC header. It reads every record that starts inside its
range to the end, wherever that lies, so each record is read by one task and no
index is needed. Files are opened through pyarrow's file systems (local and
shared folders, HDFS, object stores).
"""

from __future__ import annotations

import base64
import datetime as dt
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.tables import written

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
RANGE_BYTES = 16 << 20
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member; a revisit leaves its payload out and names the record that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(key),
        "WARC-Target-URI": quote(url or "", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        **({"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _written(folder: str, date: str):
    """Each task writes one archive under a temporary name and renames it when it is whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = posixpath.join(path, f"part-{TaskContext.get().partitionId():05d}.warc.gz")
        part, records = f"{name}.{uuid.uuid4().hex}.tmp", 0
        with store.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(record(row["key"], row["url"], row["payload"], row["digest"], row["refers_to"], row["revisit"], date))
                    records += 1
        store.move(part, name)
        yield pa.record_batch([pa.array([name]), pa.array([records], pa.int64())], ["file", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> int:
    """Writes a record for every page into new archives in ``folder``; returns their number.

    Of pages with equal payloads of at least MIN_REVISIT_BYTES bytes, the one with the
    largest id is stored, and the others become revisits of it. Null payloads are
    empty. Pages without an id are revisits too, unless no page with that payload has
    one; rows that repeat the largest id are stored each.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_column).cast("long").alias("key"), F.col(url_column).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    kept = rows.where(large).groupBy("digest").agg(F.max("key").alias("refers_to"))
    revisit = F.col("refers_to").isNotNull() & ~F.col("key").eqNullSafe(F.col("refers_to"))
    # Revisits store no payload. The others go by id as well, so that a page that is served
    # very often does not gather its copies in one task.
    named = rows.where(large).select("digest", "key", "url", F.lit(b"").alias("payload"))
    shared = named.join(kept, "digest").withColumn("revisit", revisit).where("revisit").unionByName(
        rows.where(large).join(kept.withColumnRenamed("digest", "_digest"), (F.col("digest") == F.col("_digest"))
                               & F.col("key").eqNullSafe(F.col("refers_to"))).drop("_digest").withColumn("revisit", F.lit(False)))
    small = rows.where(~large).select("digest", "key", "url", "payload", F.lit(None).cast("long").alias("refers_to"),
                                      F.lit(False).alias("revisit"))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = shared.unionByName(small).mapInArrow(_written(folder, date), "file string, records long")
    return files.agg(F.sum("records")).first()[0] or 0


def _next_record(file: pa.NativeFile, at: int, end: int, size: int) -> int | None:
    """Where the first record from ``at`` on starts, if that is before ``end``."""
    while at < end:
        data = file.read_at(min(READ_BYTES, size - at), at)
        found = data.find(MAGIC)
        while found >= 0 and at + found < end:
            head = data[found:found + 4096]
            if len(head) < 4096:
                head = file.read_at(min(4096, size - at - found), at + found)
            try:
                if zlib.decompressobj(31).decompress(head, 5) == b"WARC/":
                    return at + found
            except zlib.error:
                pass
            found = data.find(MAGIC, found + 1)
        at += max(1, len(data) - len(MAGIC) + 1)
    return None


def _member(file: pa.NativeFile, at: int, size: int) -> tuple[bytes, int]:
    """(the content of the gzip member at ``at``, where it ends)."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        data = file.read_at(min(READ_BYTES, size - at), at)
        if not data:
            raise zlib.error("the member is cut off")
        parts.append(unpack.decompress(data))
        at += len(data)
    return b"".join(parts), at - len(unpack.unused_data)


def parse_record(content: bytes) -> dict:
    """The named fields of a record and its payload; HTTP headers are taken off."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = block[:int(fields.get("content-length") or 0)]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind.lower() == "sha1":
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "stated_digest": digest or None, "payload": block}


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("stated_digest", pa.string()), ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                at, rows, held = row["begin"], [], 0
                while (at := _next_record(file, at, row["end"], row["length"])) is not None:
                    try:
                        content, at = _member(file, at, row["length"])
                    except zlib.error:
                        at += 1
                        continue
                    rows.append(parse_record(content))
                    held += len(content)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the .warc.gz files in ``folder``: (record_id, record_type,
    target_uri, refers_to, stated_digest, payload).

    Records that are damaged or cut off are left out, and reading goes on behind
    them. Empty files give no rows.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
             .select("path", "length").where("length > 0"))
    begin = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = (files.select("path", "length", begin.alias("begin"))
              .withColumn("end", F.least(F.col("begin") + range_bytes, "length")))
    # A number of its own keeps adaptive execution from merging the few small rows.
    return (ranges.repartition(max(1, ranges.count()))
            .mapInArrow(_read, "record_id string, record_type string, target_uri string, refers_to string, "
                               "stated_digest string, payload binary"))


def payload_digests(records: DataFrame) -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest) of the full
    payloads; those of revisits are found at the records they refer to. The records are
    read once, and their digests are stored without the payloads."""
    own = written(records.select(
        "record_id", "record_type", "refers_to", "stated_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")), "payload-digests")
    revisits = own.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    full = (own.where("record_type <> 'revisit'")
            .groupBy(F.col("record_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"))
            .agg(F.first("payload_bytes").alias("payload_bytes")))
    found = (revisits.join(full, ["refers_to", "stated_digest"], "left")
             .withColumnRenamed("stated_digest", "payload_digest"))
    return own.where("record_type <> 'revisit'").drop("stated_digest").unionByName(found)
