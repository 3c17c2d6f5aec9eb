"""Write records to WARC archives and read archives back, as the Spark data source ``warc``.

An archive is a sequence of gzip members, one for each record, so any reader can start
at a record.  Records are read in order: a member is inflated piece by piece, its
header says how long the block is, and the block is held against its digests.  Archives
lie in a folder that both Spark and pyarrow can open, such as a shared disk, HDFS or an
object store.  Each archive is read by one task; the writer starts a new one at ``ARCHIVE_BYTES``.
"""

import base64
import contextlib
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from kiez.session import ship_package

ARCHIVE_BYTES = 128 * 2**20
CHUNK = 2**16
BATCH_BYTES = 8 * 2**20
LEVEL = 3  # of compression
MIN_REVISIT_BYTES = 1000
COPIES_SPREAD = 32  # tasks over which the copies of one payload are dealt

WRITTEN = ["record_id", "target_uri", "refers_to", "payload"]
SCHEMA = """archive string, offset long, intact boolean, record_type string, record_id string, target_uri string,
    refers_to string, payload_bytes long, payload_digest string, payload binary"""
GZIP_START = b"\x1f\x8b\x08"
BLANK = b"\r\n\r\n"


# ----------------------------------------------------------------- records

def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _field(value: str | None) -> str | None:
    """A header value on one line; characters that would end it are escaped as in a URI."""
    return None if value is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def record(kind: str, record_id: str | None, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One WARC record.  A revisit holds the payload's HTTP header and digest, but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": _field(record_id), "WARC-Date": date, "WARC-Target-URI": _field(uri),
        "WARC-Refers-To": _field(refers_to),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + BLANK


class Member:
    """The plain bytes of the gzip member that starts at ``offset``, inflated as they are asked for."""

    def __init__(self, file: pa.NativeFile, offset: int):
        file.seek(offset)
        self.file, self.inflate, self.plain, self.read = file, zlib.decompressobj(31), bytearray(), offset

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.inflate.unconsumed_tail
        if not data:
            data = self.file.read(CHUNK)
            self.read += len(data)
            if not data:
                raise ValueError("the archive ends inside a record")
        self.plain += self.inflate.decompress(data, CHUNK)
        return True

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self._more():
                raise ValueError("a record is shorter than its length says")
        taken = bytes(memoryview(self.plain)[:size])
        del self.plain[:size]
        return taken

    def take_header(self) -> dict[str, str]:
        """Fields up to the blank line, by lower-case name."""
        seen = 0
        while (end := self.plain.find(BLANK, seen)) < 0:
            seen = max(0, len(self.plain) - len(BLANK) + 1)
            if not self._more():
                raise ValueError("a header has no end")
        lines = self.take(end + len(BLANK)).decode("utf-8", "replace").split("\r\n")
        pairs = (line.partition(":") for line in lines[1:] if ":" in line)
        return {"": lines[0]} | {name.strip().lower(): value.strip() for name, _, value in pairs}

    def end(self) -> int:
        """Where the next member starts.  Only the two line ends after the block may be left in this one."""
        while self._more():
            if len(self.plain) > len(BLANK):
                break
        if self.plain != BLANK:
            raise ValueError("a record is longer than its length says")
        return self.read - len(self.inflate.unused_data)


def _stated(digest: str | None) -> tuple[str, bytes] | None:
    """Kind and bytes of a header's digest, in base 32 or 16; None if it is missing or of unknown kind."""
    kind, _, value = (digest or "").lower().partition(":")
    if kind not in hashlib.algorithms_guaranteed or kind.startswith("shake"):
        return None
    with contextlib.suppress(ValueError):
        if len(value) == 2 * hashlib.new(kind).digest_size:
            return kind, bytes.fromhex(value)
        return kind, base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    return kind, b""


def _matches(data: bytes, digest: str | None) -> bool:
    stated = _stated(digest)
    return stated is None or hashlib.new(stated[0], data).digest() == stated[1]


def read_record(file: pa.NativeFile, offset: int) -> tuple[int, dict]:
    """The next member's offset, and the columns of the record at ``offset``.  Raises if the framing is broken."""
    member = Member(file, offset)
    head = member.take_header()
    if not head[""].startswith("WARC/"):
        raise ValueError("a record has no version line")
    block = member.take(int(head["content-length"]))
    after = member.end()
    payload, size, revisit = block, len(block), head.get("warc-type") == "revisit"
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(BLANK)
        length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
        size = int(length[1]) if length and revisit else len(payload)
    stated = head.get("warc-payload-digest")
    intact = _matches(block, head.get("warc-block-digest")) and (revisit or _matches(payload, stated))
    return after, {
        "intact": intact, "record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"),
        "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"), "payload_bytes": size,
        "payload_digest": hashlib.sha1(payload).hexdigest() if not revisit else _stated(stated)[1].hex() if _stated(stated) else None,
        "payload": None if revisit else payload,
    }


def next_start(file: pa.NativeFile, offset: int) -> int | None:
    """The first place from ``offset`` on that looks like a gzip member."""
    file.seek(offset)
    held = b""
    while data := file.read(CHUNK):
        held += data
        if (found := held.find(GZIP_START)) >= 0:
            return offset + found
        offset += len(held) - 2
        held = held[-2:]
    return None


def read_archive(file: pa.NativeFile) -> Iterator[dict]:
    """All records of an archive in order.

    What can't be read gives one row that is not intact and has no type; reading goes on
    with the next member that holds a record.
    """
    at, size, broken = 0, file.size(), False
    while at is not None and at < size:
        try:
            after, found = read_record(file, at)
        except (ValueError, KeyError, zlib.error):
            if not broken:
                yield {"offset": at, "intact": False}
            at, broken = next_start(file, at + 1), True
            continue
        yield {"offset": at} | found
        at, broken = after, False


# ------------------------------------------------------------- data source

@dataclass
class Written(WriterCommitMessage):
    archives: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    """All tasks write to a folder of this run; the archives of finished tasks are moved up at the end."""

    def __init__(self, path: str, level: int):
        self.path, self.level, self.run = path, level, uuid.uuid4().hex
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, root = fs.FileSystem.from_uri(self.path)
        folder = f"{root}/_writing-{self.run}"
        files.create_dir(folder)
        archives, out = [], None
        for batch in batches:
            for record_id, uri, refers_to, payload in zip(*(batch.column(c) for c in WRITTEN), strict=True):
                if out is None:
                    archives.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{folder}/{archives[-1]}", compression=None)
                kind = "revisit" if refers_to.is_valid else "response"
                data = record(kind, record_id.as_py(), uri.as_py(), refers_to.as_py(), payload.as_py() or b"", self.date)
                packed = zlib.compressobj(self.level, wbits=31)
                out.write(packed.compress(data) + packed.flush())
                if out.tell() >= ARCHIVE_BYTES:
                    out = out.close()
        if out is not None:
            out.close()
        return Written(archives)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.archives if message else ():
                files.move(f"{root}/_writing-{self.run}/{name}", f"{root}/{name}")
        self._clear(files, root)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*fs.FileSystem.from_uri(self.path))

    def _clear(self, files: fs.FileSystem, root: str) -> None:
        if files.get_file_info(folder := f"{root}/_writing-{self.run}").type == fs.FileType.Directory:
            files.delete_dir(folder)


@dataclass
class Archive(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, schema: pa.Schema):
        self.path, self.payload, self.schema = path, payload, schema

    def partitions(self) -> list[Archive]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return [Archive(f.path) for f in found if f.is_file and f.path.endswith(".warc.gz")] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        rows, size = [], 0
        with fs.FileSystem.from_uri(self.path)[0].open_input_file(partition.path) as file:
            for found in read_archive(file):
                if not self.payload:
                    found.pop("payload", None)
                rows.append({"archive": partition.path.rpartition("/")[2]} | found)
                size += len(found.get("payload") or b"") + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)


class WarcSource(DataSource):
    """Folders of ``.warc.gz`` files.  Option ``payload`` (true) tells whether to return payloads, not only their digests."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() == "true", to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to; name a new folder")
        return ArchiveWriter(self.options["path"], int(self.options.get("level", LEVEL)))


def write_archives(records: DataFrame, path: str) -> None:
    """Add archives with one record for each row of ``record_id, target_uri, refers_to, payload`` to a folder.

    Rows with ``refers_to`` become revisits of that record, others responses.  A null payload is
    empty; a null id or address is left out.
    """
    ship_package(records.sparkSession)
    records.sparkSession.dataSource.register(WarcSource)
    records.select(WRITTEN).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of a folder's archives, with its place, its digest as computed, and whether it is intact."""
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", payload).load(path)


# ------------------------------------------------------------------- pages

def page_records(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Records of ``pages`` (``page_id, url, html``), where equal payloads of ``min_bytes`` or more are held once.

    The page with the largest id holds the payload, the others refer to it.  Null html is
    an empty payload.  Rows that repeat that page are responses too.  Rows without an id
    refer to another page if there is one, else they are responses.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("same", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    kept = (rows.where("same IS NOT NULL").groupBy("same").agg(F.max("page_id").alias("held_by"), F.count(F.lit(1)).alias("n"))
            .where("n > 1 AND held_by IS NOT NULL").select("same", "held_by", F.explode(F.sequence(F.lit(0), F.lit(COPIES_SPREAD - 1))).alias("part")))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "target_uri"), F.lit(COPIES_SPREAD)).cast("int"))
    # Rows that can't have copies are dealt by their address instead of one common null.
    rows = rows.withColumn("same", F.coalesce("same", F.hex(F.xxhash64("page_id", "target_uri"))))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return rows.join(kept, ["same", "part"], "left").select(
        urn("page_id").alias("record_id"), "target_uri",
        F.when(~F.col("page_id").eqNullSafe(F.col("held_by")), urn("held_by")).alias("refers_to"), "payload")


def page_number(column: str) -> F.Column:
    """The page's id in the id of its record."""
    return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
