"""WARC archives as a Spark data source.

Each write task makes one file of plain WARC records whose HTTP bodies are
gzipped one by one. A manifest, written when the job commits, names the files of
the tasks that count and where they can be divided, so that retried tasks leave
nothing behind that a reader would see. Archives of other writers have no
manifest; each of their files, plain or gzipped, is read by one task. Readers parse
headers first, test pushed filters on them, and seek over the bodies that nobody
asked for.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from stress_signals.session import checkpoint_root

HEADERS = "record_id string, record_type string, target_uri string, payload_digest string, payload_length bigint, refers_to string"
SCHEMA = f"{HEADERS}, payload binary"
MANIFEST = "manifest-"
SPLIT_BYTES = 32 << 20
#: Starts the names of headers that give the exact value of another one, as JSON.
EXACT = "X-Exact-"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_FIELDS = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    "WARC-Target-URI": "target_uri",
    "WARC-Payload-Digest": "payload_digest",
    "X-Payload-Length": "payload_length",
    "WARC-Refers-To": "refers_to",
}
_COLUMNS = {header.lower(): column for header, column in _FIELDS.items()}
_EXACT_COLUMNS = {EXACT.lower() + header: column for header, column in _COLUMNS.items()}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path there. Arrow knows Hadoop's names of S3 by one name only."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class WarcSource(DataSource):
    """Format ``warc``. Options: ``path``; for writing also ``date``, the capture time of the records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return HEADERS if self.options.get("payload", "true").lower() == "false" else SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new path instead of overwriting")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


@dataclass
class Written(WriterCommitMessage):
    name: str
    splits: list[int]


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, rows: Iterator) -> Written:
        files, folder = _open(self.path)
        files.create_dir(folder)
        name, splits = f"part-{uuid.uuid4().hex}.warc", [0]
        with files.open_output_stream(f"{folder}/{name}") as out:
            for row in rows:
                if out.tell() - splits[-1] >= SPLIT_BYTES:
                    splits.append(out.tell())
                out.write(format_record(row.asDict(), self.date))
            splits.append(out.tell())
        return Written(name, splits)

    def commit(self, messages: list[Written]) -> None:
        files, folder = _open(self.path)
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps({m.name: m.splits for m in messages if m}).encode())

    def abort(self, messages: list[Written]) -> None:
        """Nothing to undo: without a manifest no reader sees the files."""


def format_record(row: dict, date: str) -> bytes:
    """One record. Revisits keep their HTTP headers and no body.

    Values that a header line can't hold have their line breaks percent-encoded
    there, and stand unaltered in a second header.
    """
    kept = row["record_type"] == "response"
    body = zlib.compress(row["payload"] or b"", 6, 31) if kept else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response"]
    for header, column in _FIELDS.items():
        if row.get(column) is not None:
            value = str(row[column])
            plain = value.replace("\r", "%0D").replace("\n", "%0A").strip()
            lines.append(f"{header}: {plain}")
            if plain != value:
                lines.append(f"{EXACT}{header}: {json.dumps(value)}")
    lines.append(f"Content-Length: {len(http) + len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name. Lines that start with a space go on with the one before."""
    found, name = {}, ""
    while (line := source.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and name:
            found[name] = f"{found[name]} {text.strip()}".strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found[name] = value.strip()
    if not line:
        raise ValueError("an archive ends within a record's header")
    return found


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks, each after a line with its size in hex."""
    source, parts = io.BytesIO(body), []
    while size := int(source.readline().split(b";")[0], 16):
        parts.append(source.read(size))
        source.readline()
    return b"".join(parts)


def _http_body(block: bytes) -> bytes:
    """The body of an HTTP message, unpacked where it is as its headers say. Else it is given as stored."""
    source = io.BytesIO(block)
    source.readline()
    try:
        headers = _headers(source)
    except ValueError:
        return b""
    body = source.read()
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _joined_chunks(body)
    except ValueError:
        pass  # many crawlers join the chunks and leave the header as it was
    try:
        return gzip.decompress(body) if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip") else body
    except (OSError, EOFError, zlib.error):
        return body


@dataclass
class FilePart(InputPartition):
    """Records that start from ``start`` on and before ``end``, or up to the end of the file."""

    path: str
    start: int
    end: int | None


class WarcReader(DataSourceReader):
    """Reads the parts of the files that manifests name, or, without any manifest, all archives below the path."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In, StringStartsWith)) and one.attribute[0] in _FIELDS.values():
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> list[FilePart]:
        files, folder = _open(self.path)
        if files.get_file_info(folder).is_file:
            return [FilePart(folder, 0, None)]
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        manifests = [info for info in found if info.base_name.startswith(MANIFEST)]
        parts = []
        for info in manifests:
            with files.open_input_stream(info.path) as source:
                for name, splits in json.loads(source.read()).items():
                    parts += [FilePart(f"{info.path.rpartition('/')[0]}/{name}", a, b) for a, b in zip(splits, splits[1:], strict=False) if b > a]
        if not manifests:
            parts = [FilePart(info.path, 0, None) for info in found if info.base_name.endswith((".warc", ".warc.gz"))]
        return parts or [FilePart("", 0, 0)]

    def _wanted(self, record: dict) -> bool:
        for one in self.filters:
            value = record[one.attribute[0]]
            if value is None:
                return False
            if isinstance(one, EqualTo) and value != one.value or isinstance(one, In) and value not in one.value:
                return False
            if isinstance(one, StringStartsWith) and not value.startswith(one.value):
                return False
        return True

    def read(self, partition: FilePart) -> Iterator[tuple]:
        if partition.end == 0:
            return
        files, _ = _open(self.path)
        with files.open_input_file(partition.path) as raw:
            source = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
            source.seek(partition.start)
            while partition.end is None or source.tell() < partition.end:
                line = source.readline()
                if not line:
                    return
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path} has no record where one should start, before byte {source.tell()}")
                headers = _headers(source)
                record = dict.fromkeys(_FIELDS.values()) | {_COLUMNS[h]: v for h, v in headers.items() if h in _COLUMNS}
                record |= {_EXACT_COLUMNS[h]: json.loads(v) for h, v in headers.items() if h in _EXACT_COLUMNS}
                record["payload_length"] = int(record["payload_length"]) if record["payload_length"] else None
                length = int(headers["content-length"])
                wanted = self._wanted(record)
                if not wanted or "payload" not in self.columns or record["record_type"] == "revisit":
                    source.seek(length, io.SEEK_CUR)
                    record["payload"] = None
                else:
                    block = source.read(length)
                    if len(block) < length:
                        raise ValueError(f"{partition.path} ends within a record")
                    http = headers.get("content-type", "").lower().startswith("application/http")
                    record["payload"] = _http_body(block) if http else block
                if wanted:
                    yield tuple(record[c] for c in self.columns)


def sha1_base32(column):
    """SHA-1 as upper-case base32. Five hex digits are 20 bits, which are four base32 digits."""
    digest = F.sha1(column)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """A record per page, where equal payloads are kept once.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id is the response and the others revisit it. Null html is an
    empty payload. Pages without an id are responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select("page_id", "url", payload.alias("payload"))
    known = known.select("*", sha1_base32(F.col("payload")).alias("digest"), F.octet_length("payload").cast("bigint").alias("payload_length"))
    owners = (
        known.where(F.col("payload_length") >= min_bytes)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("shared", "owner")
    )
    revisits = F.col("owner") != F.col("page_id")
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return known.join(owners, F.col("digest") == F.col("shared"), "left").select(
        urn(F.col("page_id")).alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        "payload_length",
        F.when(revisits, urn(F.col("owner"))).alias("refers_to"),
        F.when(revisits, None).otherwise(F.col("payload")).alias("payload"),
    )


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below ``path``, or of that one file; without ``payload`` no body is read.

    Archives of any writer will do. Payloads are HTTP bodies, unpacked, or the
    whole block of records that hold no HTTP message; revisits have none. What a
    record's headers don't state is null.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("path", path).option("payload", str(payload).lower()).load()


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write all pages to archives, by default in a new shared folder, and read them back.

    One row per page: page_id, payload_bytes, payload_digest, record_type and
    refers_to. Size and digest of responses come from the payload as read.
    """
    spark = pages.sparkSession
    path = path or f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    spark.dataSource.register(WarcSource)
    page_records(pages).write.format("warc").mode("append").option("path", path).save()
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1)
    records = read_archives(spark, path)
    stored = F.col("record_type") == "response"
    return records.select(
        F.when(F.col("record_id").isNotNull(), page("record_id")).cast("bigint").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, sha1_base32(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).cast("bigint").alias("refers_to"),
    )


def payload_digest(payload: bytes) -> str:
    """The digest of one payload, as records state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
