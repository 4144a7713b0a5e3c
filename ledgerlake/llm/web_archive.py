"""Web archives in ZIP packages: written from pages, and read back record by record.

A package holds a compressed WARC file, in which each record can be read by
itself, and an index of the records' places.  Both are stored in the ZIP file
as they are.  So the reader needs only the package's directory, in its plain or
its 64-bit form, to find them, and reads single records by their place in the
package; nothing is unpacked to disk.
"""

from __future__ import annotations

import json
import zipfile
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from io import BytesIO
from struct import unpack_from
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.stored import slices, stored
from ledgerlake.session import new_work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Records of one package, compressed.
PACKAGE_BYTES = 32_000_000
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit that keeps the headers only and names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parsed_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The headers of a record, those of its HTTP response, and the payload."""

    def split(part: bytes) -> tuple[dict[str, str], bytes]:
        head, _, rest = part.partition(b"\r\n\r\n")
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest

    headers, rest = split(data)
    http, payload = split(rest[: int(headers["Content-Length"])])
    return headers, http, payload


@dataclass(frozen=True)
class Member:
    name: str
    header: int
    size: int
    method: int


def directory(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members that a ZIP file's central directory lists, by name."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20) : end].startswith(b"PK\6\7"):  # points to the 64-bit end record
        (end_at,) = unpack_from("<Q", tail, end - 12)
        file.seek(end_at)
        length, start = unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    data, at, members = file.read(length), 0, {}
    while data[at : at + 4] == b"PK\1\2":
        method, packed, unpacked, name_size, extra_size, comment_size, header = unpack_from("<10xH8xIIHHH8xI", data, at)
        name = data[at + 46 : at + 46 + name_size].decode()
        extra = data[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, own = unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, of those fields only that are full
                full = [value == 0xFFFFFFFF for value in (unpacked, packed, header)]
                wide = iter(unpack_from(f"<{sum(full)}Q", extra, 4))
                unpacked, packed, header = (next(wide) if f else v for f, v in zip(full, (unpacked, packed, header)))
            extra = extra[4 + own :]
        members[name] = Member(name, header, packed, method)
        at += 46 + name_size + extra_size + comment_size
    return members


def member_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed as a whole; its records can't be read by place")
    file.seek(member.header)
    name_size, extra_size = unpack_from("<26xHH", file.read(30))
    return member.header + 30 + name_size + extra_size


def package(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP package of compressed records, given with their page ids, and their index."""
    places, at = [], 0
    for page_id, data in records:
        places.append(json.dumps({"page_id": page_id, "offset": at, "length": len(data)}))
        at += len(data)
    out = BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        file.writestr(ARCHIVE, b"".join(data for _, data in records))
        file.writestr(INDEX, "\n".join(places))
    return out.getvalue()


def records_in(file: BinaryIO, size: int) -> Iterator[bytes]:
    """The records of a package, each read by its place in the index."""
    members = directory(file, size)
    index_at, archive_at = (member_start(file, members[name]) for name in (INDEX, ARCHIVE))
    file.seek(index_at)
    for line in file.read(members[INDEX].size).splitlines():
        place = json.loads(line)
        file.seek(archive_at + place["offset"])
        yield zlib.decompress(file.read(place["length"]), 31)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload another page with a larger id has too.

    Payloads under ``least_bytes`` are never revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    narrow = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    narrow = stored(narrow.where(F.col("size") >= least_bytes).drop("size"), "page-digests")
    responses = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    # Both sides are plain tables, so that Spark can split a digest that very many pages share.
    responses = stored(responses.drop("pages"), "page-responses")
    return narrow.join(responses, "digest").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``); returns ``path`` and ``size`` of each package.

    Of pages with equal html, the one with the largest id becomes the response
    and the others refer to it.  Null html counts as empty, and a null url is
    left out; rows that are equal throughout are all responses, as are rows
    with a null id.  A repeated task writes new packages, and only those of the
    task that ended well are returned.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    linked = own.join(revisits(pages, least_bytes), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = pafs.FileSystem.from_uri(folder)

        def finish(records: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
            data, name = package(records), f"{uuid4().hex}.wacz"
            target.create_dir(base, recursive=True)
            with target.open_output_stream(f"{base}/{name}") as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [len(data)]})

        records, held = [], 0
        for batch in slices(batches, "html"):
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(warc_record(page_id, url, (html or "").encode(), refers_to)) + packer.flush()
                records.append((page_id, data))
                held += len(data)
                if held >= PACKAGE_BYTES:
                    yield finish(records)
                    records, held = [], 0
        if records:
            yield finish(records)

    return stored(linked.mapInArrow(write, "path string, size long"), "archive-list")


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of packages (``path``, ``size``), one row for each; a revisit has no ``payload``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def rows(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*records), kinds)], names)

        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("size").to_pylist()):
                source, name = pafs.FileSystem.from_uri(path)
                out, held = [], 0
                with source.open_input_file(name) as file:
                    for data in records_in(file, size):
                        headers, http, payload = parsed_record(data)
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and digest_of(payload) != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                        out.append((
                            _page_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                            _page_id(headers["WARC-Refers-To"]) if revisit else None, digest, int(http["Content-Length"]), None if revisit else payload,
                        ))
                        held += len(payload)
                        if held >= 8_000_000 or len(out) >= 10_000:
                            yield rows(out)
                            out, held = [], 0
                if out:
                    yield rows(out)

    return packages.repartition(F.col("path")).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to packages in a new shared folder and read their records back."""
    return read_archives(write_archives(pages, new_work_dir(pages.sparkSession, "web-archives"), least_bytes))
