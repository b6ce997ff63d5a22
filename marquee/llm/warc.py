"""WARC archives as a Spark data source: one gzip member per record.

The reader gives one partition per archive. Of every record it inflates the
header first; records that the pushed filters reject are skipped by the length
in their gzip header, or inflated without being kept where that is missing.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, IsNotNull, StringStartsWith,
                                    WriterCommitMessage)

from marquee.session import fresh_work_path

from .common import small_side, store

FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "record_date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload_bytes long, payload binary"
ARROW = pa.schema([*((c, pa.string()) for c in FIELDS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LIST = "_archives"  # names the finished archives of a folder, one a line
BATCH_BYTES = 16 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder name or URI."""
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith(("/", "file:/"))
                                  and not path.startswith("file://") else path)


def sha1_32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(data: bytes) -> bytes:
    """A gzip member whose header holds its own length (extra field "sl")."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 24 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class WarcWriter(DataSourceArrowWriter):
    """Writes an archive per task; only those of successful tasks are listed."""

    def __init__(self, path: str) -> None:
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = open_store(self.path)
        files.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "refers_to", "payload"))):
                    out.write(member(self.record(*(x.as_py() for x in row))))
        return Written(name)

    def record(self, record_id: str, uri: str | None, refers_to: str | None, payload: bytes | None) -> bytes:
        payload = payload or b""
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode()
        body = http if refers_to else http + payload
        head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {record_id}",
                f"WARC-Date: {self.date}", f"WARC-Payload-Digest: sha1:{sha1_32(payload)}"]
        if uri is not None:
            head.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
        if refers_to:
            head += [f"WARC-Refers-To: {refers_to}", f"WARC-Profile: {SAME_PAYLOAD}"]
        head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
        return "\r\n".join(head).encode() + body + b"\r\n\r\n"

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = open_store(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{LIST}") as out:
            out.write("".join(f"{m.name}\n" for m in messages if m).encode())


@dataclass
class Written(WriterCommitMessage):
    name: str


class Window:
    """Bytes of a file by position, read in large blocks."""

    def __init__(self, file: pa.NativeFile, block: int = 4 << 20) -> None:
        self.file, self.block, self.start, self.held = file, block, 0, b""

    def at(self, place: int, size: int) -> bytes:
        """Up to `size` bytes from `place`; fewer only where a block or the file ends."""
        if not self.start <= place < self.start + len(self.held):
            self.file.seek(place)
            self.start, self.held = place, self.file.read(self.block)
        return self.held[place - self.start:place - self.start + size]


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if k}


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality, membership, prefix and presence tests on header columns."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else ""
            if column in FIELDS and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.tests.append((column, f))
            else:
                yield f

    def wanted(self, row: dict[str, str | None]) -> bool:
        for column, f in self.tests:
            x = row[column]
            if x is None or not (isinstance(f, IsNotNull) or isinstance(f, In) and x in f.value
                                 or isinstance(f, EqualTo) and x == f.value
                                 or isinstance(f, StringStartsWith) and x.startswith(f.value)):
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        files, root = open_store(self.path)
        if files.get_file_info(root).type == fs.FileType.File:
            return [InputPartition(root)]
        if files.get_file_info(f"{root}/{LIST}").type == fs.FileType.File:
            with files.open_input_stream(f"{root}/{LIST}") as f:
                names = [f"{root}/{x}" for x in f.read().decode().split()]
        else:
            names = [x.path for x in files.get_file_info(fs.FileSelector(root, recursive=True))
                     if x.path.endswith((".warc.gz", ".warc"))]
        return [InputPartition(x) for x in sorted(names)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in self.records(partition.value) if partition.value else ():
            rows.append(row)
            held += len(row["payload"] or b"") + 500
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, ARROW)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    def records(self, path: str) -> Iterator[dict]:
        files, _ = open_store(self.path)
        with files.open_input_file(path) as file:
            size, window, place = file.size(), Window(file), 0
            while place < size:
                start, zipped = place, window.at(place, 2)[:1] == b"\x1f"
                unpack = zlib.decompressobj(31) if zipped else None
                data = b""
                while (cut := data.find(b"\r\n\r\n")) < 0 and place < size:
                    chunk = window.at(place, 1 << 16)
                    place += len(chunk)
                    data += unpack.decompress(chunk) if zipped else chunk
                    if zipped and unpack.eof:
                        cut = data.find(b"\r\n\r\n")
                        break
                if cut < 0:
                    raise ValueError(f"no WARC record at byte {start} of {path}")
                head = headers(data[:cut])
                length = int(head.get("content-length", 0))
                row = {c: head.get(h) for c, h in FIELDS.items()}
                row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
                good = self.wanted(row)
                skip = self.member_size(window.at(start, 24)) if zipped and not good else 0
                end = cut + 4 + length
                kept, seen = [data], len(data)
                while not skip and (not unpack.eof if zipped else seen < end) and place < size:
                    chunk = window.at(place, 1 << 16)
                    place += len(chunk)
                    more = unpack.decompress(chunk) if zipped else chunk
                    seen += len(more)
                    if good:
                        kept.append(more)
                if skip:
                    place = start + skip
                elif zipped:
                    place -= len(unpack.unused_data)
                else:
                    place = start + end
                    while window.at(place, 1) in (b"\r", b"\n") and place < size:
                        place += 1
                if good:
                    yield row | self.content(head, b"".join(kept)[cut + 4:end])

    def content(self, head: dict[str, str], body: bytes) -> dict:
        """Size and bytes of the payload; that of a revisit is named by its HTTP header only."""
        if head.get("content-type", "").startswith("application/http"):
            top, _, payload = body.partition(b"\r\n\r\n")
            if head.get("warc-type") == "revisit":
                known = headers(top).get("content-length")
                return {"payload_bytes": int(known) if known else None, "payload": None}
            body = payload
        digest = head.get("warc-payload-digest", "")
        if digest.startswith("sha1:") and digest[5:] != sha1_32(body):
            raise ValueError(f"payload of {head.get('warc-record-id')} does not match its digest")
        return {"payload_bytes": len(body), "payload": body if self.payload else None}

    @staticmethod
    def member_size(head: bytes) -> int:
        """The member's length if its gzip header tells it, else 0."""
        return struct.unpack("<I", head[16:20])[0] if len(head) == 24 and head[3] == 4 and head[12:14] == b"sl" else 0


class WarcDataSource(DataSource):
    """Format "warc". Options: path (an archive or a folder of them), payload (false: sizes and digests only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of WARC archives, one row each; filters on header columns reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_pages(spark: SparkSession, pages: DataFrame, path: str, least: int = 0) -> None:
    """Write each page (page_id, url, html) as a WARC record to the new folder `path`.

    Of pages with equal html of `least` bytes or more, the one with the largest
    page_id becomes a response and the others revisit it. Null html is empty. A
    page without an id gets an empty record name and is revisited by none; all
    rows that share the largest id are responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"),
                        F.encode(payload, "UTF-8").alias("payload"), F.sha1(payload).alias("digest"))
    shared = store(spark, rows.where(F.length("payload") >= least).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "warc-shared")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    spark.dataSource.register(WarcDataSource)
    (rows.join(small_side(shared), "digest", "left")
     .select(name("page_id").alias("record_id"), "target_uri", F.when(
         F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), name("first")).alias("refers_to"), "payload")
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archive the pages and read the records back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (a
    page_id or null) and target_uri, one row per page.
    """
    path = path or fresh_work_path(spark, "warc")
    write_pages(spark, pages, path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_warc(spark, path, payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri")
