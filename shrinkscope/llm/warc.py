"""Web archives: write pages as WARC files, and read WARC files of any size in parallel.

Each record is a gzip member of its own.  A reading task gets a byte range,
looks for gzip's magic bytes in it, takes a place for a record only if the
bytes there decode to a WARC header, and owns all records that start inside
its range, also one that ends beyond it.  Ranges of one file can therefore be
read by different tasks without an index.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkscope.llm.storage import filesystem, keep, publish

MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, offset long, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary, truncated boolean"
)


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 1 << 30, level: int = 6
) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with
    the smallest page_id becomes a response and the others revisit it.  A null
    html is empty; rows that repeat the smallest page_id are responses too, as
    are rows without a page_id.  Other columns are ignored.  Returns the
    written files (path, bytes, records); only these belong to the result,
    since a task that was repeated can have left further files.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    # A small table of payloads that occur more than once: the join below may then split a hot payload.
    repeated = keep(
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
        .drop("n"),
        "repeated-payloads",
    )
    rows = pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to"),
    )
    day = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        done, out, size, records, name = [], None, 0, 0, ""

        def close():
            out.close()
            publish(store, f"{root}/{name}.open", f"{root}/{name}")
            done.append((f"{folder}/{name}", size, records))

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out, size, records = store.open_output_stream(f"{root}/{name}.open"), 0, 0
                member = pack(record(page_id, url, html.encode(), digest, refers_to, day), level)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pydict(
            {"path": [x[0] for x in done], "bytes": [x[1] for x in done], "records": [x[2] for x in done]},
            schema=pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]),
        )

    return keep(rows.mapInArrow(write, "path string, bytes long, records long"), "archives")


def urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id, url, payload: bytes, sha1_hex: str, refers_to, day: str) -> bytes:
    """One WARC record with the page as an HTTP response; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(bytes.fromhex(sha1_hex)).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {urn(page_id)}",
        f"WARC-Date: {day}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {urn(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack(data: bytes, level: int) -> bytes:
    press = zlib.compressobj(level, zlib.DEFLATED, 31)
    return press.compress(data) + press.flush()


@dataclass
class Member:
    offset: int
    data: bytes
    truncated: bool


def members(source, size: int, start: int, end: int, chunk: int = 1 << 16) -> Iterator[Member]:
    """The archive's records that start in ``[start, end)``; ``source`` has ``read_at(n, offset)``."""
    at, held, next_read = start, b"", start

    def more() -> bool:
        nonlocal held, next_read
        if next_read >= size:
            return False
        part = source.read_at(min(chunk, size - next_read), next_read)
        held, next_read = held + part, next_read + len(part)
        return bool(part)

    while True:
        # A header needs its first bytes only; a candidate near the held bytes' end waits for more.
        found = held.find(MAGIC)
        if found < 0 or len(held) - found < 1024:
            if found > 0 or found < 0 and len(held) > 2:
                skip = found if found > 0 else len(held) - 2
                held, at = held[skip:], at + skip
                found = -1 if found < 0 else 0
            if at >= end:
                return
            if more():
                continue
            if found < 0:
                return
        at, held = at + found, held[found:]
        if at >= end:
            return
        try:
            begins = zlib.decompressobj(31).decompress(held[:1024], 5)
        except zlib.error:
            begins = b""
        if begins != b"WARC/":
            at, held = at + 1, held[1:]
            continue
        unpack, parts = zlib.decompressobj(31), []
        offset = at
        try:
            while True:
                parts.append(unpack.decompress(held))
                at, held = at + len(held), b""
                if unpack.eof or not more():
                    break
        except zlib.error:  # a damaged record: what could be read of it counts, and the search goes on after its start
            yield Member(offset, b"".join(parts), True)
            at, held, next_read = offset + 1, b"", offset + 1
            continue
        held = unpack.unused_data
        at -= len(held)
        yield Member(offset, b"".join(parts), not unpack.eof)


def header_fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(member: Member) -> Iterator[Member]:
    """The records of one gzip member; some archives pack several into one.

    Each has its member's offset.  Only the last one can be cut off.
    """
    data, at = member.data, 0
    while True:
        head = data.find(b"\r\n\r\n", at)
        length = header_fields(data[at:head]).get("content-length", "") if head >= 0 else ""
        end = head + 4 + int(length) if length.isdigit() else len(data)
        following = data.find(b"WARC/", end, end + 16)  # two line ends stand between records
        if following < 0:
            yield Member(member.offset, data[at:], member.truncated)
            return
        yield Member(member.offset, data[at:following], False)
        at = following


def parse(path: str, member: Member, with_payload: bool) -> tuple:
    head, _, rest = member.data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    length = fields.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest
    payload, http = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = header_fields(http_head)
    kind, digest, size = fields.get("warc-type"), fields.get("warc-payload-digest"), len(payload)
    if kind == "revisit":  # its payload stands in the record that it refers to
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    else:
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        path, member.offset, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"),
        fields.get("warc-target-uri"), digest, size, payload if with_payload else None, member.truncated,
    )


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """All records of the gzipped WARC ``files`` (path, bytes), one row each (see ``RECORDS``).

    Every range of ``split_bytes`` is a task's work.  The digest of a record
    with a payload is computed from the payload read, that of a revisit is
    what its header says.  A record cut off by the end of its file is marked
    truncated.
    """
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.expr(f"sequence(0L, bytes - 1, {int(split_bytes)}L)")).alias("start")
    )
    tasks = max(1, min(ranges.count(), 100_000))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
            ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("truncated", pa.bool_()),
        ])
        rows, held = [], 0

        def batch():
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
            )

        for part in batches:
            for path, size, start in zip(*(c.to_pylist() for c in part.columns), strict=True):
                store, name = filesystem(path)
                with store.open_input_file(name) as file:
                    for member in members(file, size, start, min(size, start + split_bytes)):
                        rows.extend(parse(path, record, with_payload) for record in records(member))
                        held += len(member.data) if with_payload else 500
                        if held >= 8 << 20:
                            yield batch()
                            rows, held = [], 0
        if rows:
            yield batch()

    return ranges.repartition(tasks).mapInArrow(read, RECORDS)
