"""Web archives (WARC) as a Spark data source, for writing and reading.

Each record is compressed on its own, so that archives can be joined and cut at records.  Reading
makes a partition of each file, parses a record's headers first and leaves the content of records
that the query doesn't want undecoded.
"""

from __future__ import annotations

import gzip
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from flightmart.operators.util import broadcast_if_small

SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
    "payload_length long, payload binary"
)
# WARC header of each column that a filter can be checked on before the content is read.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
SUFFIX = ".warc.gz"

# Shorter payloads are stored again: a reference to them would save nothing.
LEAST_REVISIT_BYTES = 100


def store_uri(path: str) -> str:
    """``path`` with the scheme by which Arrow knows its store: Hadoop has names of its own for S3."""
    return re.sub("^s3[an]://", "s3://", path)


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(store_uri(path))


def _value(column: str, text: str | None) -> str | None:
    """A header's value as the column shows it: ids without angle brackets, digests without their algorithm."""
    if text is None:
        return None
    if column in ("record_id", "refers_to"):
        return text.strip("<>")
    return text.removeprefix("sha256:") if column == "payload_digest" else text


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header lines up to the blank one, with names in lower case."""
    found = {}
    for line in iter(lambda: next(lines, b""), b""):
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path = path
        self.with_payload = with_payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests on headers; Spark applies the others."""
        for test in filters:
            name = test.attribute[0] if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 else None
            if name in HEADERS:
                values = {test.value} if isinstance(test, EqualTo) else set(test.value)
                self.wanted[name] = self.wanted.get(name, values) & values - {None}
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        system, root = _folder(self.path)
        files = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        names = sorted(f.path for f in files if f.path.endswith(SUFFIX))
        return [ArchiveFile(name) for name in names or [""]]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        system, _ = _folder(self.path)
        with system.open_input_stream(partition.path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
            while line := archive.readline():
                if line.strip():
                    yield from self._record(archive)

    def _record(self, archive: gzip.GzipFile) -> Iterator[tuple]:
        """The record that begins after its version line, if it is wanted."""
        headers = _headers(archive)
        left = int(headers.get("content-length", 0))
        row = {c: _value(c, headers.get(h.lower())) for c, h in HEADERS.items()}
        if any(row[c] not in values for c, values in self.wanted.items()):
            _skip(archive, left)
            return
        length = left
        if headers.get("content-type", "").startswith("application/http"):
            start = archive.tell()
            archive.readline()
            length = int(_headers(archive).get("content-length", 0))
            left -= archive.tell() - start
        payload = None
        if self.with_payload and row["record_type"] != "revisit":
            payload, left = archive.read(left), 0
        _skip(archive, left)
        yield (*row.values(), length, payload)


def _skip(archive: gzip.GzipFile, count: int) -> None:
    while count > 0:
        count -= len(archive.read(min(count, 1 << 20))) or count


@dataclass
class Written(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


class WarcWriter(DataSourceWriter):
    """Tasks write under names that readers pass over; the commit gives complete files their names."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        system, root = _folder(self.path)
        system.create_dir(root, recursive=True)
        done, out, size = Written(), None, 0
        for row in iterator:
            if out is None or size > FILE_BYTES:
                if out:
                    out.close()
                done.files.append(posixpath.join(root, f"{uuid.uuid4().hex}.part"))
                out, size = system.open_output_stream(done.files[-1], compression=None), 0
            record = gzip.compress(_record_bytes(row), compresslevel=3)
            out.write(record)
            size += len(record)
        if out:
            out.close()
        return done

    def commit(self, messages: list) -> None:
        system, _ = _folder(self.path)
        for name in (f for m in messages if m for f in m.files):
            system.move(name, name.removesuffix(".part") + SUFFIX)

    def abort(self, messages: list) -> None:
        system, _ = _folder(self.path)
        for name in (f for m in messages if m for f in m.files):
            system.delete_file(name)


def _record_bytes(row) -> bytes:
    """A record: its headers, then the HTTP response, without the payload if it revisits another."""
    payload = row.payload or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_length}\r\n\r\n"
    block = http.encode() + payload
    headers = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": f"<{row.record_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": " ".join((row.target_uri or "").split()),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row.refers_to:
        headers |= {"WARC-Refers-To": f"<{row.refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    """Format ``warc``.  Options: ``path``, and ``payload`` (``false`` to read headers alone)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the ``.warc.gz`` files in a folder; turns on filter push-down to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", with_payload).load(path)


def write_pages(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a folder, one record each.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, that with the smallest
    ``page_id`` is stored and the others refer to it.  Null ``html`` is an empty payload, a null
    ``page_id`` is written as ``urn:page:null``.  Further columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_length"),
    )
    # Digests that occur once need no partner, so that only repeated ones are looked up.
    firsts = (
        records.where(F.col("payload_length") >= LEAST_REVISIT_BYTES)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    linked = records.join(broadcast_if_small(firsts), F.col("payload_digest") == F.col("digest"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    identity = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("null")))
    rows = linked.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        identity.alias("record_id"),
        F.col("url").alias("target_uri"),
        "payload_digest",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    rows.write.format("warc").mode("append").save(path)
