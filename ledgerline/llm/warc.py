"""WARC records in ZIP packages: a writer, and a reader that extracts nothing.

A package holds one stored member ``archive/data.warc.gz``, in which every record is a
gzip member of its own, and one stored member ``indexes/index.txt`` with the length of
each record.  The reader takes the ZIP or ZIP64 directory from the end of the file,
finds both members, and reads ranges of whole records straight from the package.

Tasks write packages to shared storage and report them in a manifest.  A package that
a lost task left half-written is in no manifest and is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import staged
from ledgerline.llm.storage import locate

DATA, INDEX = "archive/data.warc.gz", "indexes/index.txt"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ALL_ONES = 0xFFFFFFFF


def record(page_id: Any, url: str | None, payload: bytes, refers_to: Any, date: str) -> bytes:
    """A response record, or a revisit record (without payload) if ``refers_to`` is given."""
    name = lambda i: f"<urn:page:{i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "urn:page",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(content: bytes) -> dict[str, Any]:
    """The fields of a record and its payload; a response whose payload doesn't match its
    digest raises ValueError."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha1:"), lambda v: int(v[10:-1]) if v and v[10:-1] else None
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if is_response else None,
    }


class PackageWriter:
    """Writes one package front to back, so any output stream will do.  Sizes are always
    given in ZIP64 form, since they are not known when a member begins."""

    def __init__(self, out: BinaryIO):
        self.out, self.at, self.directory, self.lengths = out, 0, [], []
        self._begin(DATA)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _begin(self, name: str) -> None:
        self.name, self.begin, self.crc, self.size = name.encode(), self.at, 0, 0
        self._put(struct.pack("<4s5H3I2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, ALL_ONES, ALL_ONES, len(name), 20))
        self._put(self.name + struct.pack("<2H2Q", 1, 16, 0, 0))

    def _add(self, data: bytes) -> None:
        self.crc, self.size = zlib.crc32(data, self.crc), self.size + len(data)
        self._put(data)

    def _end(self) -> None:
        self._put(struct.pack("<4sI2Q", b"PK\7\x08", self.crc, self.size, self.size))
        entry = struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 8, 0, 0, 33, self.crc, ALL_ONES, ALL_ONES, len(self.name), 28, 0, 0, 0, 0, ALL_ONES)
        self.directory.append(entry + self.name + struct.pack("<2H3Q", 1, 24, self.size, self.size, self.begin))

    def add(self, content: bytes) -> None:
        packed = zlib.compress(content, 6, 31)
        self.lengths.append(len(packed))
        self._add(packed)

    def close(self) -> None:
        self._end()
        self._begin(INDEX)
        self._add("\n".join(map(str, self.lengths)).encode())
        self._end()
        begin, entries = self.at, b"".join(self.directory)
        self._put(entries)
        end, n = self.at, len(self.directory)
        self._put(struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, n, n, len(entries), begin))
        self._put(struct.pack("<4sIQI", b"PK\6\7", 0, end, 1))
        self._put(struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, n, n, len(entries), ALL_ONES, 0))
        self.out.close()


def members(file: Any) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member of a ZIP or ZIP64 file begins, and its size.
    Compressed members can't be read by range and are left out."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest possible comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file")
    length, begin = struct.unpack_from("<2I", tail, end + 12)
    locator = file.read_at(20, tail_at + end - 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        length, begin = struct.unpack_from("<2Q", file.read_at(56, struct.unpack_from("<Q", locator, 8)[0]), 40)
    entries, at, found = file.read_at(length, begin), 0, {}
    while at < length:
        method = struct.unpack_from("<H", entries, at + 10)[0]
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<2I3H", entries, at + 20)
        header = struct.unpack_from("<I", entries, at + 42)[0]
        name, extra = entries[at + 46 : at + 46 + n_name].decode(), entries[at + 46 + n_name : at + 46 + n_name + n_extra]
        while extra:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, those of the values that didn't fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if v == ALL_ONES else v for v in (plain, packed, header))
            extra = extra[4 + n :]
        if method == 0:
            found[name] = header + 30 + sum(struct.unpack("<2H", file.read_at(4, header + 26))), packed
        at += 46 + n_name + n_extra + n_comment
    return found


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = 0, package_bytes: int = 256 << 20, date: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per row into packages under ``folder`` and return their manifest
    (``package`` and ``n_records``).

    Of equal payloads of at least ``min_revisit_bytes``, the row with the largest id is a
    response and rows with other ids revisit it; rows that repeat that id are responses
    too.  Null html is an empty payload.  An empty table gives an empty manifest."""
    rows = pages.select(
        pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"), F.coalesce(pages[html_col], F.lit("")).alias("html")
    )
    digest = F.unhex(F.sha2(F.col("html").cast("binary"), 256))
    shared = staged(
        rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads",
    )
    marked = rows.join(shared, digest == shared["digest"], "left").select(  # ids as text: pandas would round them beside nulls
        F.col("page_id").cast("string"), "url", "html",
        F.when(F.col("page_id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = locate(folder)
        files.create_dir(base, recursive=True)
        package = None
        for batch in batches:
            for page_id, url, html, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if package is None:
                    name = f"{uuid.uuid4().hex}.wacz"
                    package = PackageWriter(files.open_output_stream(f"{base}/{name}"))
                whole = lambda i: None if i is None else int(i)
                package.add(record(whole(page_id), url, html.encode("utf-8", "replace"), whole(refers_to), date))
                if package.at >= package_bytes:
                    package.close()
                    yield pd.DataFrame({"package": [f"{folder}/{name}"], "n_records": [len(package.lengths)]})
                    package = None
        if package is not None:
            package.close()
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "n_records": [len(package.lengths)]})

    return staged(marked.mapInPandas(write, "package string, n_records long"), "packages")


def read_packages(spark: SparkSession, manifest: DataFrame, with_payload: bool = True, range_bytes: int = 8 << 20) -> DataFrame:
    """A row per record of the packages listed in column ``package``: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and, unless left
    out, ``payload`` (null for revisits).  Every payload is checked against its digest."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for package in batch["package"]:
                files, path = locate(package)
                with files.open_input_file(path) as file:
                    inside = members(file)
                    (at, _), (index_at, size) = inside[DATA], inside[INDEX]
                    lengths = np.array(file.read_at(size, index_at).split(), np.int64)
                ends = np.cumsum(lengths)
                for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // range_bytes)) + 1):
                    begin = at + ends[part[0]] - lengths[part[0]]
                    yield pd.DataFrame({"package": [package], "at": [begin], "lengths": [lengths[part]]})

    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * with_payload
    types = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for package, at, lengths in batch.itertuples(index=False):
                files, path = locate(package)
                with files.open_input_file(path) as file:
                    data = memoryview(file.read_at(int(sum(lengths)), at))
                rows = []
                for length in lengths:
                    found = parse(zlib.decompress(data[:length], 31))
                    rows.append([found[c] for c in columns])
                    data = data[length:]
                out = pd.DataFrame(rows, columns=columns, dtype=object)
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = manifest.select("package").mapInPandas(find, "package string, at long, lengths array<long>")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return ranges.repartition(parts).mapInPandas(read, types + ", payload binary" * with_payload)
