"""Web pages in WARC archives, with an index of captures for reading single pages back.

Archives hold one gzip member per record, so any record can be read by a range of bytes. A page whose
content another page has too is stored once, the others as revisits that refer to it.

The index has two levels. Captures are sorted by their address with the host reversed, so pages of a domain
stand together, and written in compressed blocks. Each index file ends with a sparse directory: the first
key of every block. A lookup finds the file among the first keys of all files, the block in the
directory, both by binary search, and reads no more than that block.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import Ranges, create_file, work_folder, written

FILE_BYTES = 1 << 30  # an archive ends after the record that reaches this size
BLOCK_CAPTURES = 2000
_TAIL = "<QI"  # where an index file's directory begins, and its length
_CAPTURES = "key string, file string, position long, length long"
_RECORDS = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def capture_key(url: str | None) -> str:
    """An address for sorting: the host reversed, then path and query, such as ``org,example,www)/a?b=1``.

    Scheme, user, default port and fragment don't matter, nor does the case of the host. No address gives "".
    """
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:  # no valid address
        return url
    if not host:
        return url
    port = "" if port in (None, 80, 443) else f":{port}"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def url_key(url: str = "url") -> Column:
    """``capture_key`` of a column."""

    @F.arrow_udf("string")
    def keys(urls: pa.Array) -> pa.Array:
        return pa.array(map(capture_key, urls.to_pylist()), pa.string())

    return keys(url)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, html: str, date: str, refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One record as a gzip member. A revisit has the headers of its page, but not the content."""
    payload = html.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(refers_to)}"]
    return gzip.compress("\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(member: bytes) -> dict:
    """Columns of a record (see ``read_captures``). Content that doesn't match its digest raises ``ValueError``."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        found = name.removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found else None

    return {
        "page_id": number(headers["WARC-Record-ID"]),
        "url": headers.get("WARC-Target-URI"),
        "html": None if revisit else payload.decode(),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": number(headers["WARC-Refers-To"]) if revisit else None,
    }


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the captures, a row per record.

    Of pages with equal content, that with the largest ``page_id`` is the response and all others revisit it.
    Rows that tie for it are all responses; rows without an id are revisits if any page has one. NULL
    content counts as empty. Files go to the shared folder.
    """
    folder = work_folder(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    rows = rows.select("page_id", "url", "html", "kept", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if file is None:
                    name, file = create_file(folder, ".warc.gz")
                record = format_record(row["page_id"], row["url"], row["html"], date, row["kept"], row["revisit"])
                captures.append((capture_key(row["url"]), name, file.tell(), len(record)))
                file.write(record)
                if file.tell() >= FILE_BYTES:
                    file.close()
                    file = None
            if captures:
                yield pa.record_batch([pa.array(x) for x in zip(*captures)], ["key", "file", "position", "length"])
        if file is not None:
            file.close()

    return written(rows.mapInArrow(write, _CAPTURES), "captures")


def write_index(captures: DataFrame) -> DataFrame:
    """Write the index of ``captures``; returns ``first_key`` and ``file`` of each index file."""
    folder = work_folder(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, directory, waiting = None, None, [], []

        def flush() -> None:
            block = zlib.compress("\n".join(json.dumps(row) for row in waiting).encode(), 4)
            directory.append((waiting[0][0], file.tell(), len(block)))
            file.write(block)
            waiting.clear()

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    name, file = create_file(folder, ".cdx")
                waiting.append(row)
                if len(waiting) == BLOCK_CAPTURES:
                    flush()
        if waiting:
            flush()
        if file is not None:
            packed = zlib.compress(json.dumps(directory).encode())
            start = file.tell()
            file.write(packed + struct.pack(_TAIL, start, len(packed)))
            length = file.tell()
            file.close()
            yield pa.record_batch([pa.array([directory[0][0]]), pa.array([name]), pa.array([length])], ["first_key", "file", "length"])

    rows = captures.select("key", "file", "position", "length").repartitionByRange("key").sortWithinPartitions("key")
    return written(rows.mapInArrow(write, "first_key string, file string, length long"), "index-files")


class CaptureIndex:
    """Looks keys up; keeps the directory and the block that it used last."""

    def __init__(self, files: list[tuple[str, str, int]]) -> None:
        self.files = sorted((first.encode(), name, length) for first, name, length in files)
        self.ranges = Ranges()
        self.directory: tuple[str, list, list] = ("", [], [])
        self.block: tuple[tuple[str, int], list, list] = (("", 0), [], [])

    def _open(self, name: str, length: int) -> tuple[list, list]:
        if self.directory[0] != name:
            start, size = struct.unpack(_TAIL, self.ranges.read(name, length - struct.calcsize(_TAIL), struct.calcsize(_TAIL)))
            entries = json.loads(zlib.decompress(self.ranges.read(name, start, size)))
            self.directory = (name, entries, [entry[0].encode() for entry in entries])
        return self.directory[1:]

    def _read(self, name: str, position: int, length: int) -> tuple[list, list]:
        if self.block[0] != (name, position):
            rows = [json.loads(line) for line in zlib.decompress(self.ranges.read(name, position, length)).split(b"\n")]
            self.block = ((name, position), rows, [row[0].encode() for row in rows])
        return self.block[1:]

    def find(self, key: str) -> Iterator[list]:
        """All captures under ``key``: key, file, position and length. Keys sort by their bytes."""
        wanted = key.encode()
        place = bisect_right(self.files, wanted, key=lambda f: f[0]) - 1  # equal keys share a file
        if place < 0:
            return
        _, name, length = self.files[place]
        entries, firsts = self._open(name, length)
        for _, position, size in entries[max(0, bisect_left(firsts, wanted) - 1) : bisect_right(firsts, wanted)]:
            rows, keys = self._read(name, position, size)
            yield from rows[bisect_left(keys, wanted) : bisect_right(keys, wanted)]


def look_up(index: DataFrame, keys: DataFrame) -> DataFrame:
    """The captures of all distinct keys in the column ``key`` (see ``capture_key``); unknown ones have none.

    The driver holds one row per index file, never the directories.
    """
    files = [tuple(row) for row in index.select("first_key", "file", "length").collect()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = CaptureIndex(files)
        for batch in batches:
            found = [row for key in batch.column("key").to_pylist() for row in captures.find(key)]
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found)], ["key", "file", "position", "length"])

    ordered = keys.select("key").where("key is not null").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(find, _CAPTURES)


def read_captures(captures: DataFrame) -> DataFrame:
    """The records of ``captures``: page_id, url, html (NULL in revisits), payload_bytes and payload_digest
    of the whole content, record_type, and refers_to, the page that a revisit refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, schema = Ranges(), None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [parse_record(files.read(*row)) for row in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))]
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                schema = schema or pa.schema(list(zip(rows[0], types)))
                yield pa.RecordBatch.from_pylist(rows, schema)
        files.close()

    # Records that lie together are read together; large files are spread over tasks.
    part = F.floor(F.col("position") / (64 << 20))
    spread = captures.select("file", "position", "length").repartition("file", part).sortWithinPartitions("file", "position")
    return spread.mapInArrow(read, _RECORDS)
