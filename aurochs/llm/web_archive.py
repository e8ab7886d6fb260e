"""Web archives packaged as ZIP files: write and read them record by record.

An archive is a ZIP file that holds WARC data and its index uncompressed
("stored"), each record being a gzip member of its own.  The reader finds the
members through the central directory (with its 64-bit extension), takes the
record positions from the index and deals them out to tasks that read only those
byte ranges, so an archive may be larger than any task's memory."""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from aurochs.llm.storage import stored
from aurochs.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MIN_REVISIT = 100
ARCHIVE_BYTES = 8 << 20
RANGE_BYTES = 1 << 20
STORED = 0

# Signatures and layouts of the ZIP structures that are read here.
END = struct.Struct("<4s4H2LH")          # PK\5\6: counts, size and offset of the directory
END_64_LOCATOR = struct.Struct("<4sLQL")  # PK\6\7: offset of the 64-bit end record
END_64 = struct.Struct("<4sQ2H2L4Q")      # PK\6\6
ENTRY = struct.Struct("<4s6H3L5H2L")      # PK\1\2: one member in the directory
LOCAL = struct.Struct("<4s5H3L2H")        # PK\3\4: before a member's data


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int  # offset of the local header


class StoredFile:
    """A file whose slices are read from storage when they are asked for."""

    def __init__(self, path: str):
        store, name = FileSystem.from_uri(path)
        self.file = store.open_input_file(name)

    def __enter__(self) -> StoredFile:
        return self

    def __exit__(self, *error) -> None:
        self.file.close()

    def __len__(self) -> int:
        return self.file.size()

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(len(self))
        return self.file.read_at(max(0, stop - start), start)


def members(data: memoryview | StoredFile) -> Iterator[Member]:
    """The members that a ZIP file's central directory lists."""
    tail = bytes(data[-(END.size + 0xFFFF + END_64_LOCATOR.size):])
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no end of central directory: not a ZIP file or cut off")
    *_, count, length, offset, _ = END.unpack_from(tail, at)
    locator = at - END_64_LOCATOR.size
    if locator >= 0 and tail[locator:locator + 4] == b"PK\6\7":
        end = END_64_LOCATOR.unpack_from(tail, locator)[2]
        *_, count, length, offset = END_64.unpack(data[end:end + END_64.size])
    directory, at = bytes(data[offset:offset + length]), 0
    for _ in range(count):
        entry = ENTRY.unpack_from(directory, at)
        method, packed, size, header = entry[4], entry[8], entry[9], entry[16]
        name_end = at + ENTRY.size + entry[10]
        extra, following = name_end, name_end + entry[11] + entry[12]
        while extra < name_end + entry[11]:
            tag, length = struct.unpack_from("<2H", directory, extra)
            if tag == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, extra + 4))
                size, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (size, packed, header))
            extra += 4 + length
        yield Member(directory[at + ENTRY.size:name_end].decode("utf-8", "replace"), method, packed, header)
        at = following


def start_of(data: memoryview | StoredFile, member: Member) -> int:
    """Where a stored member's bytes start in the file."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed and can't be read by range")
    *_, name, extra = LOCAL.unpack(data[member.header:member.header + LOCAL.size])
    return member.header + LOCAL.size + name + extra


def content(data: memoryview | StoredFile, member: Member) -> memoryview | bytes:
    """A stored member's bytes."""
    start = start_of(data, member)
    return data[start:start + member.size]


def lines(data: StoredFile, member: Member) -> Iterator[bytes]:
    """A stored member's lines, read block by block."""
    start, rest = start_of(data, member), b""
    for at in range(start, start + member.size, RANGE_BYTES):
        *whole, rest = (rest + data[at:min(at + RANGE_BYTES, start + member.size)]).split(b"\n")
        yield from whole
    yield rest


def ranges(data: StoredFile) -> Iterator[tuple[int, list[int]]]:
    """Where the indexed records are: the start of each run of records that follow
    one another, of about ``RANGE_BYTES``, and their lengths."""
    found = {m.name: m for m in members(data)}
    starts = {name: start_of(data, m) for name, m in found.items() if name.startswith("archive/")}
    first, end, lengths = 0, 0, []
    for member in (m for name, m in found.items() if name.startswith("indexes/")):
        for line in filter(bytes.strip, lines(data, member)):
            entry = json.loads(line.split(b" ", 2)[2])
            at = starts[f"archive/{entry['filename']}"] + int(entry["offset"])
            if lengths and (at != end or end - first >= RANGE_BYTES):
                yield first, lengths
                lengths = []
            first = at if not lengths else first
            lengths.append(int(entry["length"]))
            end = at + lengths[-1]
    if lengths:
        yield first, lengths


def headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """WARC headers and payload of a compressed record."""
    top, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    warc = headers(top)
    return warc, rest[:int(warc["content-length"])].partition(b"\r\n\r\n")[2]


def _record(row: dict) -> bytes:
    """One gzip member with a response, or with a revisit that keeps only the
    response's HTTP headers."""
    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = "".join((row["url"] or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Target-URI: {url}",
             f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Package:
    """An archive that is written record by record to a new file in ``folder``."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, name = FileSystem.from_uri(self.path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(name, buffer_size=1 << 20)
        self.package = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.data = self.package.open(DATA, "w", force_zip64=True)
        self.index, self.size = [], 0

    def add(self, row: dict) -> None:
        record = _record(row)
        entry = {"url": row["url"], "filename": DATA.split("/")[1], "offset": str(self.size), "length": str(len(record))}
        self.index.append(f"page:{row['page_id']} 0 {json.dumps(entry)}")
        self.data.write(record)
        self.size += len(record)

    def close(self) -> pa.RecordBatch:
        self.data.close()
        self.package.writestr(INDEX, "\n".join(self.index))
        self.package.close()
        self.file.close()
        return pa.record_batch({"path": pa.array([self.path], pa.string())})


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Pack pages into archives of about ``archive_bytes``, written once as ZIP
    files to the shared folder: one row ``(path)`` per archive.

    Of the pages with equal payloads of at least 100 bytes, the one with the
    smallest id is written as a response and the others as revisits that refer to
    it; smaller payloads are always responses.  A null payload is empty and a
    null url blank.  Pages without an id are left out; other columns are
    ignored; an empty table gives no archive."""
    rows = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = (rows.where(F.octet_length("html") >= MIN_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
                .select("digest", "first").checkpoint())

    folder = scratch_path(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]):
        package = None
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for row in batch.slice(at, 100).to_pylist():
                    package = package or _Package(folder)
                    package.add(row)
                    if package.size >= archive_bytes:
                        yield package.close()
                        package = None
        if package:
            yield package.close()

    return stored(rows.join(repeated, "digest", "left")
                  .withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).drop("first")
                  .mapInArrow(write, "path string"))


def read_archives(archives: DataFrame, path: str = "path") -> DataFrame:
    """Every record of ZIP-packaged archives, given as a column of paths or URIs
    that every executor can open: ``(page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload)``.

    Size and SHA-256 digest are taken from the payload as read.  ``payload`` is null
    for a revisit, whose size and digest are those of the record it refers to, or
    null if no such record holds the payload that the revisit names.  Null paths are skipped; a file that is not a ZIP file
    is an error; no files give no rows."""
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def page(name: str | None) -> int | None:
        return int(name.strip("<>").rpartition(":")[2]) if name else None

    def find(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for name in batch["path"].to_pylist():
                with StoredFile(name) as file:
                    for start, lengths in ranges(file):
                        yield pa.record_batch({"path": pa.array([name], pa.string()), "start": pa.array([start], pa.int64()),
                                               "lengths": pa.array([lengths], pa.list_(pa.int64()))})

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for part in batch.to_pylist():
                with StoredFile(part["path"]) as file:
                    data, at, rows = file[part["start"]:part["start"] + sum(part["lengths"])], 0, []
                for length in part["lengths"]:
                    warc, payload = parsed(data[at:at + length])
                    at += length
                    revisit = warc["warc-type"] == "revisit"
                    rows.append((page(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"],
                                 page(warc.get("warc-refers-to")), None if revisit else len(payload),
                                 warc["warc-payload-digest"].partition(":")[2] if revisit
                                 else hashlib.sha256(payload).hexdigest(), None if revisit else payload))
                    if len(rows) == 200 or at == len(data):
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))
                        rows = []

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (archives.select(F.col(path).alias("path")).where("path is not null").repartition(tasks)
             .mapInArrow(find, "path string, start long, lengths array<long>").repartition(tasks)
             .mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                               "payload_digest string, payload binary"))
    # Every record looks up its payload's holder, a response itself, so that no key is null.
    measured = (found.where("record_type <> 'revisit'").groupBy(F.col("page_id").alias("holder"), "payload_digest")
                .agg(F.max("payload_bytes").alias("size")))
    return (found.withColumn("holder", F.coalesce("refers_to", "page_id")).join(measured, ["holder", "payload_digest"], "left")
            .select("page_id", "url", "record_type", "refers_to", F.col("size").alias("payload_bytes"),
                    F.when(F.col("size").isNotNull(), F.col("payload_digest")).alias("payload_digest"), "payload"))
