"""Web archives packaged as ZIP files: written by Spark tasks, read by byte ranges.

A package stores ``archive/data.warc.gz`` (one gzip member per WARC record) and
``indexes/index.txt`` (record key, offset and length) without compressing them again, so a
reader finds any record from the ZIP directories and the index, and reads just its bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import shared_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.txt"
PACKAGE_BYTES = 8 << 20
SMALLEST_REVISIT = 100
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

ReadRange = Callable[[int, int], bytes]


def _directory(read: ReadRange, size: int) -> tuple[int, int]:
    """Offset and length of the central directory, from the end records of a ZIP or ZIP64 file."""
    tail_at = max(0, size - 22 - 65535 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (record,) = struct.unpack_from("<Q", tail, end - 12)
        length, offset = struct.unpack_from("<QQ", read(record, 56), 40)
    return offset, length


def stored_members(read: ReadRange, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the content of every stored (uncompressed) member of a ZIP file.

    ``read(offset, length)`` returns bytes of the file. Compressed members are left out.
    """
    offset, length = _directory(read, size)
    entries, at, members = read(offset, length), 0, {}
    while entries[at : at + 4] == b"PK\x01\x02":
        method, packed, whole = (*struct.unpack_from("<H", entries, at + 10), *struct.unpack_from("<II", entries, at + 20))
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", entries, at + 28)
        (header,) = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + n_name].decode()
        extra = entries[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            n_name_here, n_extra_here = struct.unpack_from("<HH", read(header, 30), 26)
            members[name] = (header + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def read_records(read: ReadRange, size: int) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record, read one range at a time."""
    members = stored_members(read, size)
    start, _ = members[DATA]
    for line in read(*members[INDEX]).decode().splitlines():
        _, offset, length = line.split()
        record = gzip.decompress(read(start + int(offset), int(length)))
        head, _, block = record.partition(b"\r\n\r\n")
        http, _, rest = block.partition(b"\r\n\r\n")
        fields = [dict(h.split(": ", 1) for h in part.decode().split("\r\n")[1:]) for part in (head, http)]
        yield fields[0], fields[1], rest[: len(rest) - 4]


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1)


def package(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package of compressed WARC records, with an index of their places.

    Its archive comment is one line feed, which ``write_archives`` leaves to the text writer.
    """
    out, index, at = io.BytesIO(), [], 0
    for key, record in records:
        index.append(f"{key} {at} {len(record)}\n")
        at += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(DATA, b"".join(r for _, r in records))
        z.writestr(INDEX, "".join(index))
        z.comment = b"\n"
    return out.getvalue()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page (``page_id, url, html``) into ZIP packages under ``path``.

    NULL html counts as an empty payload and a NULL url as an empty one. Of pages with equal
    payloads of at least 100 bytes, the one with the smallest id is a response and the others
    are revisits of it, without the payload. Packages are written by Spark's own file writer,
    so ``path`` may be on any storage Spark can reach. ``date`` is the capture time to note.
    """
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    repeated = (
        known.filter(F.octet_length("html") >= SMALLEST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first")
    )
    marked = known.join(repeated, "digest", "left").select("page_id", "url", "html", F.nullif("first", "page_id").alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f"{part}-{n}"]), pa.array([package(held)[:-1]])], ["name", "content"])

        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, refers_to = (batch.column(c)[i].as_py() for c in range(4))
                held.append((page_id, _record(page_id, url, html.encode(), refers_to, date)))
                size += len(held[-1][1])
                if size >= PACKAGE_BYTES:
                    yield close()
                    held, size, n = [], 0, n + 1
        if held:
            yield close()

    packed = marked.mapInArrow(pack, "name string, content binary")
    packed.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Page id, payload size and digest, record type and original page of every archived record.

    The size and digest of a response come from its payload, those of a revisit from its headers.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
        for batch in batches:
            for content in batch.column("content"):
                view = memoryview(content.as_buffer())
                rows = []
                for warc, http, payload in read_records(lambda at, n: bytes(view[at : at + n]), len(view)):
                    kind = warc["WARC-Type"]
                    full = kind == "response"
                    digest = hashlib.sha256(payload).hexdigest() if full else warc["WARC-Payload-Digest"].partition(":")[2]
                    size = len(payload) if full else int(http["Content-Length"])
                    rows.append((number(warc["WARC-Record-ID"]), size, digest, kind, None if full else number(warc["WARC-Refers-To"])))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder of the shared storage and read the archives back."""
    path = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path)
