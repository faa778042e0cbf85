"""Web archives packed in ZIP files, written and read in place.

A package holds compressed WARC records in the stored (uncompressed) member
``archive/data.warc.gz`` and their places in ``indexes/index.cdxj``. Because members are stored, a record can
be read with one range request: the reader takes the end of the file, finds the central directory,
in its 32-bit or ZIP64 form, locates the members, reads the index, and
fetches records by offset. Nothing is extracted.

Packages are written by the tasks through the file system of the target folder, which has
to be one that all executors share. A task that runs again writes a package of its own, and only
packages named by the task that counted are ever read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrow import map_arrow
from keelson.sources.store import checkpoint_root, materialize

REVISIT_BYTES = 1000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = (b"PK" + x for x in (b"\x05\x06", b"\x06\x06", b"\x06\x07", b"\x01\x02", b"\x03\x04"))
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_DATE = "1970-01-01T00:00:00Z"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class RangeReader:
    """Bytes of a file by offset, with as few requests as asked for."""

    def __init__(self, uri: str):
        system, path = file_system(uri)
        self._file = system.open_input_file(path)
        self.size = self._file.size()

    def read(self, at: int, n: int) -> bytes:
        return self._file.read_at(n, at)


@dataclass(frozen=True)
class Member:
    name: str
    at: int
    size: int


def _wide(extra: bytes, fields: list[int]) -> list[int]:
    """The sizes and offset of an entry, from its ZIP64 field where the short ones overflow."""
    at = 0
    while at + 4 <= len(extra):
        kind, n = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = list(struct.unpack_from(f"<{n // 8}Q", extra, at + 4))
            return [values.pop(0) if f == 0xFFFFFFFF and values else f for f in fields]
        at += 4 + n
    return fields


def stored_members(reader: RangeReader) -> dict[str, Member]:
    """The stored members of a ZIP file and where their bytes begin."""
    tail_at = max(0, reader.size - 65_557)
    tail = reader.read(tail_at, reader.size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP end record")
    count, size, at = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == _LOCATOR64:
        (end64,) = struct.unpack_from("<Q", tail, locator + 8)
        record = reader.read(end64, 56)
        if record[:4] != _END64:
            raise ValueError("broken ZIP64 end record")
        count, size, at = struct.unpack_from("<QQQ", record, 32)
    directory, here, found = reader.read(at, size), 0, {}
    for _ in range(count):
        if directory[here : here + 4] != _ENTRY:
            raise ValueError("broken ZIP directory")
        (method,) = struct.unpack_from("<H", directory, here + 10)
        packed, plain, n, more, comment = struct.unpack_from("<IIHHH", directory, here + 20)
        (start,) = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46 : here + 46 + n].decode()
        plain, packed, start = _wide(directory[here + 46 + n : here + 46 + n + more], [plain, packed, start])
        if method == 0:
            local = reader.read(start, 30)
            if local[:4] != _LOCAL:
                raise ValueError(f"no member at the place of {name}")
            found[name] = Member(name, start + 30 + sum(struct.unpack_from("<HH", local, 26)), plain)
        here += 46 + n + more + comment
    return found


def _record(row: dict, html: bytes) -> bytes:
    """One WARC record; a revisit names the page that has the payload and carries none."""
    revisit = row["record_type"] == "revisit"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head if revisit else head + html
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row['page_id']} {row['url']}')}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((row["url"] or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class _Package:
    """A ZIP file with two stored members, written front to back."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = file_system(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self._out, self._at, self._entries, self.index = system.open_output_stream(path), 0, [], []
        self._begin(DATA)

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self._at += len(data)

    def _begin(self, name: str) -> None:
        # Size and checksum follow the data (flag 8) in their ZIP64 form, announced by the extra field.
        self._entry, self._sum = (name.encode(), self._at), 0
        extra = struct.pack("<HHQQ", 1, 16, 0, 0)
        self._write(_LOCAL + struct.pack("<HHHHHIIIHH", 45, 8, 0, 0, 33, 0, 0xFFFFFFFF, 0xFFFFFFFF, len(self._entry[0]), len(extra)) + self._entry[0] + extra)
        self._data_at = self._at

    def add(self, data: bytes) -> int:
        """Append to the open member; returns the offset inside it."""
        at = self._at - self._data_at
        self._sum = zlib.crc32(data, self._sum)
        self._write(data)
        return at

    def _end(self) -> None:
        size = self._at - self._data_at
        self._write(b"PK\x07\x08" + struct.pack("<IQQ", self._sum, size, size))
        self._entries.append((*self._entry, self._sum, size))

    def close(self) -> str:
        self._end()
        self._begin(INDEX)
        for line in self.index:
            self.add(line)
        self._end()
        at = self._at
        for name, start, crc, size in self._entries:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, start)
            self._write(_ENTRY + struct.pack("<HHHHHHIIIHHHHHII", 45, 45, 8, 0, 0, 33, crc, 0xFFFFFFFF, 0xFFFFFFFF, len(name), len(extra), 0, 0, 0, 0, 0xFFFFFFFF) + name + extra)
        end, count = self._at, len(self._entries)
        self._write(_END64 + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, count, count, end - at, at))
        self._write(_LOCATOR64 + struct.pack("<IQI", 0, end, 1))
        self._write(_END + struct.pack("<HHHHIIH", 0, 0, count, count, 0xFFFFFFFF, 0xFFFFFFFF, 0))
        self._out.close()
        return self.uri


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    package, names = None, []
    for batch in batches:
        for row in batch.to_pylist():
            package = package or _Package(folder)
            data = gzip.compress(_record(row, row.pop("html")), 1, mtime=0)
            place = {"offset": package.add(data), "length": len(data)}
            package.index.append(json.dumps(row | place).encode() + b"\n")
            if place["offset"] >= PACKAGE_BYTES:
                names.append(package.close())
                package = None
    if package:
        names.append(package.close())
    yield pa.RecordBatch.from_pydict({"package": pa.array(names, pa.string())})


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a WARC record for each row of ``pages`` and return the packages' URIs (``package``).

    Looks at ``page_id``, ``url`` and ``html``; the payload is the HTML in UTF-8, empty for null.
    Of equal payloads of at least 1000 bytes the page with the greatest id has the
    response and all others are revisits of it; where it has several rows, so do responses.
    Rows without an id never lend their payload. ``folder`` defaults to a new one in the shared checkpoint folder.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    payload = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    hashed = payload.withColumn("payload_digest", F.sha1("html")).withColumn("payload_bytes", F.octet_length("html").cast("long"))
    owners = (
        hashed.filter(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("pages"))
        .filter("pages > 1 and owner is not null")
        .select("payload_digest", "owner")
    )
    revisit = (F.col("payload_bytes") >= REVISIT_BYTES) & F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    rows = hashed.join(owners, "payload_digest", "left").select(
        "page_id",
        "url",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("owner")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(revisit, F.lit(b"")).otherwise(F.col("html")).alias("html"),
    )
    return materialize(map_arrow(rows, partial(_write, folder), "package string"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for uri in batch.column("package").to_pylist():
            reader = RangeReader(uri)
            members = stored_members(reader)
            index = reader.read(members[INDEX].at, members[INDEX].size).splitlines()
            for first in range(0, len(index), 500):
                places, rows = [json.loads(x) for x in index[first : first + 500]], []
                # Records of a run lie side by side: one request serves them all.
                begin, stop = places[0]["offset"], places[-1]["offset"] + places[-1]["length"]
                block = reader.read(members[DATA].at + begin, stop - begin)
                for place in places:
                    at = place["offset"] - begin
                    fields, payload = parse_record(gzip.decompress(block[at : at + place["length"]]))
                    response = fields["WARC-Type"] == "response"
                    digest = hashlib.sha1(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                        raise ValueError(f"damaged payload of page {place['page_id']} in {uri}")
                    rows.append(
                        (place["page_id"], place["url"], fields["WARC-Type"], place["refers_to"], digest,
                         len(payload) if response else place["payload_bytes"], payload if response else None)
                    )
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of packages (``package``: URI), each read by its place in the index.

    Revisits have a null ``payload``; ``refers_to`` is the page that has it, and length and digest are
    those of the full payload. A damaged payload stops the job.
    """
    return map_arrow(packages.select("package"), _read, RECORDS)
