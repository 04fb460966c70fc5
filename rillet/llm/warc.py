"""WARC archives as a Spark data source, and pages stored in them once per distinct content.

``register_warc(spark)`` adds the format ``warc``.  Reading plans one partition for each archive
file, tests filters on record headers before a record's content is looked at, and with the option
``payload=false`` returns no content at all.  Paths may lie in any store that Arrow can open.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

#: Columns and the header of each; ``payload`` is what follows the HTTP headers.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
SUFFIX = ".warc.gz"
#: A writing task begins another file after this many bytes of records.
FILE_BYTES = 1 << 30
ROWS_AT_ONCE = 256


def register_warc(spark: SparkSession) -> None:
    """Add the format ``warc`` to a session and let it take part in filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(DataSource):
    """Format ``warc``; columns as in ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder: use mode('append')")
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over tests of headers; Spark applies the others."""
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "prefix", IsNotNull: "there"}
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if type(f) in kinds and column in HEADERS and len(f.attribute) == 1:
                self.tests.append((HEADERS[column].lower(), kinds[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(SUFFIX)]

    def wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.tests:
            mine = headers.get(name)
            if mine is None or not (kind == "there" or kind == "equal" and mine == value or kind == "in"
                                    and mine in value or kind == "prefix" and mine.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[tuple] = []
        with store.open_input_stream(partition.path, compression=None) as raw, gzip.open(raw) as stream:
            for headers, payload in read_records(stream, self.wanted, self.payload):
                rows.append((*(headers.get(h.lower()) for h in HEADERS.values()), payload))
                if len(rows) == ROWS_AT_ONCE:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(HEADERS) + [pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [*HEADERS, "payload"])


def read_records(stream: BinaryIO, wanted: Callable[[dict[str, str]], bool],
                 payload: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers (lower-case names) and payload of each wanted record; others are skipped over."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        if not wanted(headers):
            stream.seek(size, 1)
            continue
        if not payload:
            stream.seek(size, 1)
            yield headers, None
            continue
        block = stream.read(size)
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield headers, None if headers["warc-type"] == "revisit" else block


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files under names that readers pass over; the commit renames those of the
    attempts that count, so a task that was lost or run twice leaves no record behind."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        paths, out, size = [], None, 0
        try:
            for batch in iterator:
                for row in range(batch.num_rows):
                    if out is None or size > FILE_BYTES:
                        if out:
                            out.close()
                        paths.append(f"{folder}/{uuid.uuid4().hex}{SUFFIX}.open")
                        out, size = store.open_output_stream(paths[-1], compression=None), 0
                    record = record_bytes({c: batch.column(c)[row].as_py() for c in batch.schema.names})
                    out.write(gzip.compress(record, 3, mtime=0))  # each record can be read by itself
                    size += len(record)
        finally:
            if out:
                out.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


def record_bytes(row: dict) -> bytes:
    """One record, from the columns of ``SCHEMA``; null columns have no header."""
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    headers = [f"{header}: {re.sub(r'[\x00-\x20\x7f]', lambda m: quote(m[0]), str(row[column]))}"
               for column, header in HEADERS.items() if row[column] is not None]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + http + payload + b"\r\n\r\n"


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``; other columns are ignored).

    Of pages with equal content of at least ``least_bytes`` bytes, the one with the smallest page_id
    is stored as a response and the others as revisits of it, without content.  A null html is an
    empty page.  Rows that repeat the smallest page_id are responses too, and so are pages without a
    page_id whose content no numbered page has."""
    register_warc(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    known = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
             .withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")}))
    first = (known.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id")))
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (known.join(first, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        page_urn(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), F.lit(now).alias("date"),
        F.when(again, page_urn(F.col("first_id"))).alias("refers_to"), _payload_digest(F.col("digest")).alias("payload_digest"),
        F.col("size").cast("string").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def _payload_digest(sha1: Column) -> Column:
    """A hexadecimal SHA-1 as archives write it."""
    base32 = F.udf(lambda digest: digest and "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), useArrow=True)
    return base32(sha1)


def page_urn(page_id):
    """The record id of a page."""
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder; see ``SCHEMA``."""
    register_warc(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(records: DataFrame) -> DataFrame:
    """Page numbers and content facts of records.  Length and digest are worked out from the payload;
    records read without one, such as revisits, have those of their headers."""
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"), F.coalesce(
            F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.regexp_replace(F.coalesce(_payload_digest(F.sha1("payload")), "payload_digest"), "^sha1:", "").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
