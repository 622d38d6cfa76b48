"""Web archives: WARC records in ZIP packages, written by tasks and read back by byte ranges.

A package holds the records as a stored member, each record compressed by itself, and an
index member with every record's offset and length. A reader needs only the directory at
the end of the package, the index and the ranges of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.store import saved
from quantfold.operators.bars import spread
from quantfold.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_KINDS = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or, if it refers to another page's, a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The fields of _RECORD from one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), size, digest, payload if response else None


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of every stored member of a ZIP or ZIP64 package, from its central directory alone."""
    tail_size = min(size, 22 + 65_535 + 20)
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    end = tail.rindex(b"PK\x05\x06")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        where = struct.unpack_from("<Q", tail, tail.rindex(b"PK\x06\x07", 0, end) + 8)[0]
        file.seek(where)
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, name_size, extra_size, note_size, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, wide = directory[at + 46 + name_size : at + 46 + name_size + extra_size], []
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that overflow
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
            extra = extra[4 + n :]
        full, packed, offset = (wide.pop(0) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
        if method != 0:
            raise ValueError(f"member {name} is compressed and can't be read by ranges")
        file.seek(offset)
        name_size, extra_size = struct.unpack_from("<26xHH", file.read(30))
        found[name] = (offset + 30 + name_size + extra_size, packed)
        at += 46 + struct.unpack_from("<H", directory, at + 28)[0] + struct.unpack_from("<H", directory, at + 30)[0] + note_size
    return found


def _written(folder: str, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < most:
                        record = warc_record(*row)
                        member.write(record)
                        index.append(f"{at} {len(record)}")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return run


def write_archives(pages: DataFrame, folder: str, most: int = 256 << 20) -> DataFrame:
    """Write `pages` (page_id, url, html) as packages of about `most` bytes in a new folder, and return their names.

    Of pages with equal payloads that with the smallest page_id is stored; the others
    refer to it. A null html is an empty payload, a null url an empty address. Rows that
    share that smallest page_id, or have none, are stored in full. A task that runs again
    writes packages with new names, and only those returned count.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").select("digest", "first")
    rows = pages.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    return saved(rows.drop("digest", "first").mapInArrow(_written(folder, most), "archive string"), "archives")


def read_archives(archives: DataFrame, folder: str, part: int = 16 << 20) -> DataFrame:
    """All records of the named packages: page_id, url, record_type, refers_to, payload size and digest, and payload.

    Packages are read in ranges of about `part` bytes, which tasks share out, so one
    large package does not hold up the rest. A revisit record has a null payload.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            with store.open_input_file(f"{root}/{name}") as file:
                members = zip_members(file, file.size())
                file.seek(members[INDEX][0])
                index = [tuple(map(int, line.split())) for line in file.read(members[INDEX][1]).decode().splitlines()]
            parts: dict[int, list[int]] = {}
            for offset, length in index:
                parts.setdefault(offset // part, []).append(length)
            starts = {k: min(o for o, _ in index if o // part == k) for k in parts}
            yield pa.RecordBatch.from_pydict({"archive": [name] * len(parts), "start": [members[RECORDS][0] + starts[k] for k in parts], "lengths": list(parts.values())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{root}/{name}") as file:
                    file.seek(start)
                    for k in range(0, len(lengths), 500):
                        columns = zip(*(parse_record(file.read(n)) for n in lengths[k : k + 500]))
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _KINDS)], names=[f.split()[0] for f in _RECORD.split(", ")])

    found = archives.mapInArrow(ranges, "archive string, start long, lengths array<long>")
    return spread(found, "archive", "start").mapInArrow(records, _RECORD)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive `pages` under the shared checkpoint folder and read every record back."""
    folder = scratch_path(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
