"""Web pages as WARC records in ZIP packages, and reading them back by byte ranges.

A package holds two members, both stored uncompressed: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.cdxj``,
which lists each record's offset and length. A reader fetches the package's
end, finds the members through the central directory (ZIP64 or not), reads the
index, and then reads just the bytes of the records, without unpacking the
package.

Payloads that occur more than once are kept in one record; the other pages get
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import os
import re
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once it holds so many bytes of records.
PACKAGE_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(record_id: str | None) -> int | None:
    number = record_id.removeprefix("<urn:page:").rstrip(">") if record_id else ""
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzipped record. A revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    block = http if revisit else http + payload
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


class _Package:
    """A ZIP package in the making."""

    def __init__(self):
        self.data, self.index = io.BytesIO(), []

    def add(self, record: bytes, url: str | None) -> None:
        entry = {"url": url or "", "offset": self.data.tell(), "length": len(record), "filename": os.path.basename(DATA)}
        self.index.append(json.dumps(entry))
        self.data.write(record)

    def close(self) -> bytes:
        """The finished package. Its last byte is missing: a line end, which the text writer adds, is declared as its comment."""
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            for name, content in ((DATA, self.data.getbuffer()), (INDEX, "\n".join(self.index).encode())):
                with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                    member.write(content)
            package.comment = b"\n"
        return out.getvalue()[:-1]


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> str:
    """Write a WARC record for each page into ZIP packages below ``folder``, and return their folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id keeps the payload in a response record (each of its
    rows, if the table repeats it) and the others revisit it. All smaller
    payloads are kept. A null payload is an empty one. A page without an id
    revisits a page that has one, and is a response if there is none.

    Packages are written by Spark's text writer, a package a file, so a lost
    or repeated task leaves none behind half-written or twice.
    """
    originals, packages = os.path.join(folder, "originals"), os.path.join(folder, "packages")
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    large = F.octet_length(payload) >= min_revisit_bytes
    # Written first: a plain table on either side lets the join split a payload that very many pages share.
    (
        pages.where(large)
        .groupBy(F.sha1(payload).alias("digest"))
        .agg(F.max(F.col(id_column).cast("long")).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1 and original is not null")
        .select("digest", "original")
        .write.parquet(originals)
    )
    records = (
        pages.select(
            F.col(id_column).cast("long").alias("page_id"),
            F.col(url_column).cast("string").alias("url"),
            payload.alias("payload"),
            F.when(large, F.sha1(payload)).alias("digest"),
        )
        .join(spark.read.schema("digest string, original long").parquet(originals), "digest", "left")
        .select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
    )

    def package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = _Package()
        closed = lambda: pa.RecordBatch.from_arrays([pa.array([current.close()], pa.binary())], names=["package"])
        for batch in batches:
            for page_id, url, content, original in zip(*(column for column in batch.columns), strict=True):
                page_id, url, original = page_id.as_py(), url.as_py(), original.as_py()
                current.add(warc_record(page_id, url, content.as_py(), original, original is not None, date), url)
                if current.data.tell() >= PACKAGE_BYTES:
                    yield closed()
                    current = _Package()
        if current.index:
            yield closed()

    (
        records.mapInArrow(package, "package binary")
        .select(F.col("package").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(packages)
    )
    return packages


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the content of each stored member, from the central directory of a ZIP or ZIP64 file."""
    tail_at = max(0, size - 22 - 0xFFFF)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, at = struct.unpack_from("<10xHII", tail, end)
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, at):
        (record_at,) = struct.unpack_from("<8xQ", tail, tail.rindex(b"PK\x06\x07", 0, end))
        file.seek(record_at)
        count, length, at = struct.unpack("<32xQQQ", file.read(56))
    file.seek(at)
    directory, place, members = file.read(length), 0, {}
    for _ in range(count):
        flags_method, stored, full, name_length, extra_length, comment_length, header = struct.unpack_from(
            "<8xI8xIIHHH8xI", directory, place
        )
        name = directory[place + 46 : place + 46 + name_length].decode()
        extra_at = place + 46 + name_length
        place = extra_at + extra_length + comment_length
        while extra_at + 4 <= place - comment_length:
            kind, extra_size = struct.unpack_from("<HH", directory, extra_at)
            if kind == 1:  # 64-bit values of just those fields that are full
                wide = iter(struct.unpack_from(f"<{extra_size // 8}Q", directory, extra_at + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            extra_at += 4 + extra_size
        if flags_method >> 16 == zipfile.ZIP_STORED:
            file.seek(header)
            local_name, local_extra = struct.unpack("<26xHH", file.read(30))
            members[name] = (header + 30 + local_name + local_extra, stored)
    return members


def parse_record(compressed: bytes) -> tuple:
    """A row of ``RECORDS`` from one gzipped record; fails if its payload does not have the digest it states."""
    head, _, rest = gzip.decompress(compressed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (
        _page_of(fields["WARC-Record-ID"]),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        _page_of(fields.get("WARC-Refers-To")),
        None if revisit else payload,
        int(re.search(rb"Content-Length: (\d+)", http)[1]),
        digest,
    )


def _open(uri: str) -> BinaryIO:
    """A file for random reads, by the URI that Spark lists it under."""
    uri = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", uri))
    files, path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return files.open_input_file(path)


def read_archives(spark: SparkSession, packages: str) -> DataFrame:
    """Every record of the packages in a folder: ``RECORDS``, with a null payload for revisits.

    Spark lists the packages; tasks read the records' byte ranges from them.
    """
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with _open(uri) as package:
                    members = zip_members(package, size)
                    index_at, index_length = members[INDEX]
                    data_at, _ = members[DATA]
                    package.seek(index_at)
                    rows = []
                    for line in package.read(index_length).decode().split("\n"):
                        entry = json.loads(line)
                        package.seek(data_at + entry["offset"])
                        rows.append(parse_record(package.read(entry["length"])))
                        if len(rows) == 1000:
                            yield to_batch(rows)
                            rows = []
                    if rows:
                        yield to_batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(packages)
    return files.where("length > 0").select("path", "length").mapInArrow(read, RECORDS)
