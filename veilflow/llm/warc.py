"""WARC archives of crawled pages: a writer and a splittable reader.

Every record is a gzip member of its own, so an archive can be read from any
byte offset: a task scans its byte range for the gzip magic number, accepts a
candidate once its decoded start is a WARC header, and owns the records whose
first byte lies inside the range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.llm.files import attempt_file, open_storage, stored
from veilflow.session import new_run_dir
from veilflow.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

FILES_SCHEMA = "path string, bytes long, records long"
RECORD_SCHEMA = ("page_id long, target_uri string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary, path string, position long")
RECORD_ARROW = pa.schema([
    ("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("path", pa.string()),
    ("position", pa.int64())])


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Page id, URL, payload, its SHA-1 and ``refers_to`` for each row of ``pages``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is archived in full and the others refer to it.  A null
    html is an empty payload.  Rows that repeat the smallest id, and equal
    payloads that all lack an id, are archived in full.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (rows.filter(F.length("payload") >= min_bytes).groupBy("sha1")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
                .filter("copies > 1").drop("copies"))
    refers = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    return rows.join(repeated, "sha1", "left").withColumn("refers_to", refers).drop("first_id")


def encode_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None,
                  date: str) -> bytes:
    """One WARC record as a gzip member."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(marked: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``mark_revisits`` as archives in ``folder``; returns path, bytes and records per file.

    Each task writes one file under a name of its own.  The returned table is
    stored and lists only the files of tasks that succeeded: read the archives
    through it, never by listing the folder.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, records = "", None, 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "sha1", "refers_to"))):
                if out is None:
                    path = attempt_file(folder, ".warc.gz")
                    storage, local = open_storage(path)
                    storage.create_dir(local.rpartition("/")[0], recursive=True)
                    out = storage.open_output_stream(local, compression=None)
                member = encode_record(*row, date)
                out.write(member)
                size, records = size + len(member), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})

    return stored(marked.mapInArrow(write, FILES_SCHEMA), "warc-files")


def members(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, decoded bytes) of each WARC member of ``source`` that starts in [start, end)."""
    source.seek(start)
    data = memoryview(source.read(end - start + len(MAGIC) - 1))
    raw = data.obj

    def decode(at: int) -> tuple[bytes, int] | None:
        """The member at ``at`` and where it ends, or None if no WARC record starts there."""
        unpack, parts, total, source_at = zlib.decompressobj(31), [], 0, start + len(data)
        while not unpack.eof:
            chunk = data[at:at + CHUNK]
            if not chunk:
                source.seek(source_at)
                chunk = source.read(CHUNK)
                source_at += len(chunk)
                if not chunk:
                    return None
            at += len(chunk)
            try:
                parts.append(unpack.decompress(chunk))
            except zlib.error:
                return None
            total += len(parts[-1])
            if total >= 5 and not (parts[0] if len(parts[0]) >= 5 else b"".join(parts)).startswith(b"WARC/"):
                return None
        return b"".join(parts), at - len(unpack.unused_data)

    at = raw.find(MAGIC)
    while 0 <= at < end - start:
        found = decode(at)
        if found and found[0].startswith(b"WARC/"):
            yield start + at, found[0]
            at = found[1] if found[1] >= len(data) else raw.find(MAGIC, found[1])
        else:
            at = raw.find(MAGIC, at + 1)


def parse_record(record: bytes) -> dict:
    """Page id, URI, type, reference, payload, and the payload's length and digest.

    Both are computed from a response's payload; a revisit holds no payload,
    so its header states them.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]
    row = {"page_id": page("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
           "record_type": fields["warc-type"], "refers_to": page("warc-refers-to")}
    if row["record_type"] == "revisit":
        return row | {"payload": None, "payload_bytes": int(fields["warc-payload-length"]),
                      "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}
    return row | {"payload": payload, "payload_bytes": len(payload),
                  "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def read_warc(files: DataFrame, split_bytes: int = 32 << 20, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records of the archives listed in ``files`` (path, bytes), whatever their order and size.

    Archives are cut into ranges of ``split_bytes``, each read by one task, so
    a single large archive is read in parallel.  Bytes that hold no valid
    record are skipped.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                storage, local = open_storage(span["path"])
                rows, held = [], 0
                with storage.open_input_file(local) as source:
                    for position, record in members(source, span["start"], span["end"]):
                        rows.append(parse_record(record) | {"path": span["path"], "position": position})
                        held += len(record)
                        if held >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    spans = files.filter("bytes > 0").select("path", "bytes", start.alias("start"))
    spans = spans.select("path", "start", F.least(F.col("start") + split_bytes, F.col("bytes")).alias("end"))
    return spans.repartition(max(1, spans.count())).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    marked = mark_revisits(read_table(spark, tables_dir, "pages"))
    files = write_warc(marked, new_run_dir(spark, "warc"))
    return read_warc(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                   "target_uri")
