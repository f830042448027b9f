"""WARC records in ZIP packages: writing web pages, and reading records in place.

A package holds archive members (``archive/*.warc.gz``) and indexes
(``indexes/*.cdxj``), all stored without ZIP compression. The reader finds the
central directory from the package's end, with ZIP64 fields where sizes need
them, reads the indexes, and then fetches each record with a range read. No
member is ever extracted.

Of pages with equal content one is written as a response and the others as
revisits of it.

An index line is a key, a timestamp and a JSON object with ``filename``,
``offset`` and ``length`` of a gzip-compressed record in its archive."""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm.tables import stored, text_slices
from leavewise.sources.storage import list_dir

READ_BYTES = 8 << 20
INDEX_LINES = 20_000
_NONE32, _NONE16 = 0xFFFFFFFF, 0xFFFF


class Member(NamedTuple):
    name: str
    start: int
    size: int


def _zip64_end(source, end: bytes, end_at: int) -> tuple[int, int]:
    """Size and offset of the central directory."""
    size, offset = struct.unpack_from("<II", end, 12)
    if _NONE32 not in (size, offset) and struct.unpack_from("<H", end, 10)[0] != _NONE16:
        return size, offset
    locator = source.read_at(20, end_at - 20)
    if locator[:4] != b"PK\x06\x07":
        return size, offset
    record = source.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
    if record[:4] != b"PK\x06\x06":
        raise ValueError("damaged ZIP64 end record")
    return struct.unpack_from("<QQ", record, 40)


def stored_members(source) -> list[Member]:
    """The package's members that are stored without compression. ``source`` has
    ``size()`` and ``read_at(bytes, offset)``."""
    total = source.size()
    tail_at = max(0, total - 22 - _NONE16)
    tail = source.read_at(total - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package")
    size, offset = _zip64_end(source, tail[at:at + 22], tail_at + at)
    directory, members, at = source.read_at(size, offset), [], 0
    while directory[at:at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
        extra, end = at + 46 + names, at + 46 + names + extras
        while extra + 4 <= end:
            kind, length = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                # Only fields that don't fit above are here, in this order.
                wide = iter(struct.unpack_from(f"<{length // 8}Q", directory, extra + 4))
                full = next(wide) if full == _NONE32 else full
                packed = next(wide) if packed == _NONE32 else packed
                header = next(wide) if header == _NONE32 else header
            extra += 4 + length
        if method == 0:
            local = source.read_at(30, header)
            members.append(Member(name, header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed))
        at = end + comment
    return members


def _index_lines(source, member: Member) -> Iterator[dict]:
    rest, at, end = b"", member.start, member.start + member.size
    while at < end:
        data = rest + source.read_at(min(READ_BYTES, end - at), at)
        at = min(end, at + READ_BYTES)
        *lines, rest = data.split(b"\n")
        yield from (json.loads(x.split(b" ", 2)[2]) for x in lines if x)
    if rest:
        yield json.loads(rest.split(b" ", 2)[2])


def packages_in(spark: SparkSession, folder: str) -> DataFrame:
    """Column ``package``: all packages (``*.wacz`` or ``*.zip``) in a folder."""
    names = [n for n, is_dir in list_dir(spark, folder) if not is_dir and n.endswith((".wacz", ".zip"))]
    return spark.createDataFrame([(f"{folder}/{n}",) for n in names], "package string")


def record_locations(packages: DataFrame) -> DataFrame:
    """``package``, ``offset`` and ``length`` of every record that the given packages index."""

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["package"]):
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as source:
                members = {m.name: m for m in stored_members(source)}
                rows = []
                for member in (m for n, m in members.items() if n.startswith("indexes/")):
                    for line in _index_lines(source, member):
                        archive = members[f"archive/{line['filename']}"]
                        rows.append((path, archive.start + int(line["offset"]), int(line["length"])))
                        if len(rows) >= INDEX_LINES:
                            yield pd.DataFrame(rows, columns=["package", "offset", "length"])
                            rows = []
                yield pd.DataFrame(rows, columns=["package", "offset", "length"])

    spread = packages.select("package").repartition(int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInPandas(locate, "package string, offset long, length long")


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}, rest


def parse_record(data: bytes) -> tuple:
    """(record id, type, uri, refers to, payload bytes, payload digest, payload)
    of one compressed record. A response's digest is computed from its payload
    and must equal the stated one; a revisit has no payload and tells the
    original's length and digest."""
    warc, block = _headers(zlib.decompress(data, 31))
    http, payload = _headers(block[:int(warc["content-length"])])
    stated, kind = warc.get("warc-payload-digest", "").removeprefix("sha1:"), warc["warc-type"]
    if kind == "revisit":
        size, payload = int(http.get("content-length", 0)), None
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        if stated and stated != digest:
            raise ValueError(f"payload of {warc['warc-record-id']} doesn't match its digest")
        stated = digest
    return (warc["warc-record-id"].strip("<>"), kind, warc.get("warc-target-uri"),
            warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None, size, stated, payload)


RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, "
          "payload binary")


def read_records(locations: DataFrame) -> DataFrame:
    """The records at the given locations, all or a selection of them.
    Neighbouring records are fetched with one request."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            wanted = list(frame.itertuples(index=False, name=None))
            at = 0
            while at < len(wanted):
                path, start, length = wanted[at]
                to, end = at + 1, start + length
                while to < len(wanted) and wanted[to][:2] == (path, end) and end + wanted[to][2] - start <= READ_BYTES:
                    end += wanted[to][2]
                    to += 1
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as source:
                    data = source.read_at(end - start, start)
                yield pd.DataFrame([parse_record(data[o - start:o - start + n]) for _, o, n in wanted[at:to]], columns=names)
                at = to

    locations = stored(locations, "record-locations")
    parts = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = locations.repartitionByRange(parts, "package", "offset").sortWithinPartitions("package", "offset")
    return ordered.mapInPandas(read, RECORD)


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A compressed response, or a revisit of the page ``original`` with an equal payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    name = uuid.uuid4().urn if page_id is None else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}",
             "Content-Type: application/http; msgtype=response"]
    lines += [f"WARC-Target-URI: {' '.join(url.split())}"] if url else []
    lines += [f"WARC-Refers-To: <urn:page:{original}>"] if original is not None else []
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame) -> DataFrame:
    """Append ``original``: the largest ``page_id`` among pages with equal ``html``
    (null counts as empty), null for that page itself and for pages without an id."""
    digest = F.sha1(F.coalesce("html", F.lit("")))
    copies = pages.groupBy(digest.alias("digest")).agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    copies = stored(copies.drop("n"), "equal-pages")
    rows = pages.withColumn("digest", digest).join(copies, "digest", "left")
    return rows.withColumn("original", F.when(F.col("last") != F.col("page_id"), F.col("last"))).drop("digest", "last")


def write_packages(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``), one package for each task.
    Returns the stored names of the finished packages, column ``package``; a
    task that was repeated leaves a package that is not among them."""
    stamp = "".join(c for c in date if c.isdigit())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = fs.FileSystem.from_uri(folder)
        store.create_dir(inner, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{inner}/{name}") as out:
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                    for rows in (part for batch in batches for part in text_slices(batch, "html")):
                        for page_id, url, html, original in zip(*(rows[c].to_pylist() for c in ("page_id", "url", "html", "original"))):
                            data = page_record(page_id, url, (html or "").encode(), original, date)
                            archive.write(data)
                            place = {"filename": "data.warc.gz", "offset": at, "length": len(data)}
                            index.append(f"page:{page_id} {stamp} {json.dumps(place)}\n")
                            at += len(data)
                package.writestr("indexes/index.cdxj", "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["package"])

    rows = with_originals(pages.select("page_id", "url", "html"))
    return stored(rows.select("page_id", "url", "html", "original").mapInArrow(write, "package string"), "packages")


def page_number(name: str) -> Column:
    """The page id in a record's name, null if it has none."""
    return F.nullif(F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1), F.lit("")).cast("long")
