"""Writes web pages as WARC archives, and reads them back.

Pages are cut into shards by page id and written in its order, each record
compressed on its own.  A file is closed once it is large enough.  All headers,
dates and digests follow from the pages and the arguments, so the same pages
give the same bytes, whichever task writes them and however often.

A file is written under a temporary name and renamed when it is complete.  The
manifest, a table with one row per file, is written last.  Readers open only the
files it lists, so what a lost task or a stopped job left behind is never read.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are always written in full.
LEAST_SHARED = 100

#: Compressed bytes after which a file is closed.
FILE_BYTES = 1 << 30

#: Bytes of payload that one task should write, and the most shards of one archive.
SHARD_BYTES, MAX_SHARDS = 1 << 25, 4096

#: Page ids drawn for each shard to find where shards begin.
DRAWN = 32

MANIFEST = "file string, shard int, part int, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(33, 127)))


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, digest, refers_to)`` of every page whose payload an earlier page has too.

    Only ids and digests are shuffled, combined before that, so one page copied
    a million times is one row per task.
    """
    ids = pages.where(F.octet_length("payload") >= LEAST_SHARED).select("page_id", F.sha2("payload", 256).alias("digest"))
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return ids.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def with_shards(rows: DataFrame, pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``rows`` with their ``shard``, a range of page ids, and the number of shards; pages without id come first.

    The bounds come from ids chosen by their hash, so equal pages are always cut alike.
    """
    count, size = pages.agg(F.count("*"), F.sum(F.octet_length("payload"))).first()
    shards = min(MAX_SHARDS, 1 + (size or 0) // shard_bytes)
    every = max(1, count // (shards * DRAWN))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").distinct()
    ids = sorted(row[0] for row in chosen.where("page_id IS NOT NULL").collect())
    bounds = sorted({float(ids[len(ids) * k // shards]) for k in range(1, shards)}) if ids else []
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) == 2:
        return rows.withColumn("shard", F.lit(0)), 1
    cutter = Bucketizer(splits=splits, inputCol="at", outputCol="in")
    cut = cutter.transform(rows.withColumn("at", F.coalesce(F.col("page_id").cast("double"), F.lit(float("-inf")))))
    return cut.withColumn("shard", F.col("in").cast("int")).drop("at", "in"), len(splits) - 1


def record(kind: str, name: str, date: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    lines = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in lines.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of a page: a response, or a revisit that leaves the payload to ``refers_to``."""
    name = f"page:{'' if page_id is None else page_id}"
    headers = {
        "WARC-Target-URI": quote(url, safe=PRINTABLE) if url else f"urn:{name}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", name, date, headers, block + payload)
    return record("revisit", name, date, {**headers, "WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{refers_to}>"}, block)


class ArchiveFiles:
    """Writes records to numbered files of a shard; ``done`` lists those that are complete."""

    def __init__(self, folder: str, date: str, file_bytes: int) -> None:
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.root)
        self.date, self.file_bytes = date, file_bytes
        self.shard, self.part, self.out, self.done = None, 0, None, []

    def add(self, shard: int, data: bytes) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.part = shard, 0
        if self.out is None:
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}"
            self.out, self.digest, self.records, self.size = self.files.open_output_stream(self.temporary), sha256(), 0, 0
            self._write(record("warcinfo", f"file:{self.name()}", self.date, {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._write(data)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()
            self.part += 1

    def name(self) -> str:
        return f"pages-{self.shard:05d}-{self.part:05d}.warc.gz"

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files.move(self.temporary, f"{self.root}/{self.name()}")
            self.done.append((self.name(), self.shard, self.part, self.records, self.size, self.digest.hexdigest()))
            self.out = None


def _arrow_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


FILES_SCHEMA = pa.schema(
    [("file", pa.string()), ("shard", pa.int32()), ("part", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]
)
PAGES_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to WARC files in ``folder``, a new folder; return the manifest.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the page with the smallest
    id is written in full and the others refer to it.  ``date`` is the time of the
    crawl, as pages carry none.

    A null text is an empty payload, a null address the page's own name.  Pages
    without id are written in full.  Rows that repeat an id each get a record.
    No pages give a manifest without files.
    """
    spark = pages.sparkSession
    source = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    # A revisit's mark is sorted in front of its page, so the payloads are shuffled once only.
    marks = revisits(source).select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    rows = source.select("*", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to")).unionByName(marks)
    cut, shards = with_shards(rows, source, shard_bytes)
    placed = cut.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, marked, shared = ArchiveFiles(folder, date, file_bytes), None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                page, address, payload, digest, refers_to, shard = (column[row].as_py() for column in batch.columns)
                if payload is None:
                    if page != marked:
                        marked, shared = page, {}
                    shared[digest] = refers_to
                    continue
                digest = sha256(payload).hexdigest()
                first = shared.get(digest) if page is not None and page == marked else None
                files.add(shard, page_record(page, address, payload, digest, first, date))
        files.close()
        if files.done:
            yield _arrow_rows(files.done, FILES_SCHEMA)

    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of every record of an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def parse_page(headers: dict[str, str], block: bytes, payloads: bool) -> tuple:
    """The row of a response or revisit record; a payload that does not match its digest is an error."""
    number = lambda name: int(name.strip("<>").rpartition(":")[2] or -1) if name else None
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    page = headers["warc-record-id"].strip("<>").rpartition(":")[2]
    if headers["warc-type"] == "response":
        size = len(payload)
        if sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of page {page} does not match its digest")
    else:
        size = next(int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        payload = None
    return int(page) if page else None, headers["warc-target-uri"], headers["warc-type"], number(headers.get("warc-refers-to")), size, digest, payload if payloads else None


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page of the archive in ``folder``, from the files that its manifest lists.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, for responses if ``payloads`` is set, ``payload``.  Files are
    read as streams, and every payload is checked against its digest.
    """
    listed = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as stream:
                    for headers, block in read_records(stream):
                        if headers["warc-type"] == "warcinfo":
                            continue
                        rows.append(parse_page(headers, block, payloads))
                        size += len(block) if payloads else 200
                        if size >= 1 << 23:
                            yield _arrow_rows(rows, PAGES_SCHEMA)
                            rows, size = [], 0
                if rows:
                    yield _arrow_rows(rows, PAGES_SCHEMA)

    return listed.repartition(max(1, listed.count()), "file").mapInArrow(read, RECORDS)
