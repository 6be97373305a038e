"""Web archive records in ZIP packages.

Each task writes one package with two stored members: ``archive/data.warc.gz``, in which every record
is a gzip member of its own, and ``indexes/index.tsv`` (record id, offset, length). A reader finds the members through the package's
central directory, ZIP64 fields included, and reads single records by their byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.files import located
from pitwall.llm.staging import small_batches, staged
from pitwall.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
NO_ID = "none"
READ_BYTES = 4 << 20


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that names the page with an equal payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{NO_ID if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Archive headers, HTTP headers and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = located(folder)
        system.create_dir(root)
        # An attempt that fails leaves a package that no list names.
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.zip"
        at, index = 0, []
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as member:
                for batch in batches:
                    for page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        record = gzip.compress(warc_record(page, url, html or b"", refers_to, date), 1, mtime=0)
                        member.write(record)
                        index.append(f"{NO_ID if page is None else page}\t{at}\t{len(record)}\n")
                        at += len(record)
            with package.open(INDEX, "w", force_zip64=True) as member:
                member.write("".join(index).encode())
        if index:
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], names=["path", "records"])
    return run


def write_packages(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page and return the list of packages.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is
    stored and the others refer to it. A null page is an empty payload. A page without an id refers
    to an equal page that has one, or is stored itself.
    """
    small_batches(pages.sparkSession)
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("sha1"))
    first = rows.where(F.length("html") >= least_bytes).groupBy("sha1").agg(F.min("page").alias("first_page"))
    joined = rows.join(first, "sha1", "left")
    other = F.when(~F.col("page").eqNullSafe(F.col("first_page")), F.col("first_page"))
    return staged(joined.select("page", "url", "html", other.alias("refers_to")).mapInArrow(_write(folder, date), "path string, records long"), "packages")


def members(source: io.IOBase, size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of every stored member of a ZIP file of ``size`` bytes."""

    def read(at: int, n: int) -> bytes:
        source.seek(at)
        return source.read(n)

    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (wide := read(locator, 20)).startswith(b"PK\6\7"):
        length, start = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", wide, 8)[0], 56), 40)
    directory, at, found = read(start, length), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, k = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while k < len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # 64-bit values, only of the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            k += 4 + n
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", read(offset + 26, 4))
            found[name] = (offset + 30 + own_name + own_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def records(path: str) -> Iterator[bytes]:
    """Every record of a package, by its range in the index."""
    system, name = located(path)
    with system.open_input_file(name) as source:
        found = members(source, source.size())
        at, length = found[INDEX]
        source.seek(at)
        ranges = [tuple(map(int, line.split(b"\t")[1:])) for line in source.read(length).splitlines()]
        data, _ = found[DATA]
        held, held_at = b"", 0
        for offset, size in ranges:
            if offset + size > held_at + len(held):  # neighbouring records come in one read
                source.seek(data + offset)
                held, held_at = source.read(max(size, min(READ_BYTES, found[DATA][1] - offset))), offset
            yield gzip.decompress(held[offset - held_at : offset - held_at + size])


def _page(urn: str | None) -> int | None:
    number = urn.strip("<>").rpartition(":")[2] if urn else NO_ID
    return None if number == NO_ID else int(number)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def described(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            for record in records(path):
                head, http, payload = parse_record(record)
                kind, stated = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and digest(payload) != stated:
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                rows.append((_page(head["WARC-Record-ID"]), int(http["Content-Length"]), stated, kind, _page(head.get("WARC-Refers-To"))))
                if len(rows) == 10_000:
                    yield described(rows)
                    rows = []
            if rows:
                yield described(rows)


def read_packages(packages: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record."""
    tasks = max(1, packages.count())
    return packages.repartition(tasks, "path").mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write the pages to a new folder of packages and describe their records."""
    return read_packages(write_packages(pages, scratch_path(spark, "warc"), date))
