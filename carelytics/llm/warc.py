"""Web archives (WARC 1.1): writing pages as records, and a reader that salvages damaged files."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.session import store

RECORD_ID = "urn:page:"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(rb"\x1f\x8b\x08|" + _VERSION_LINE.pattern)
_UNPACK_BYTES = 1 << 16
_CRLF = "\r\n"

READ_SCHEMA = (
    "file string, offset bigint, length bigint, problem string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)


def _header(name: str, value) -> F.Column:
    """A header line, or nothing where the value is null. Line breaks in a value would end the header, so they are escaped."""
    text = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit(_CRLF)), F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    captured: str,
    min_revisit_bytes: int = 100,
    records_per_file: int = 50_000,
) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) to archive files below ``path``.

    The payload is the html in UTF-8, after a short HTTP header that gives
    its length; null html is an empty payload. Of equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest page id is stored and the
    others refer to it as revisits; smaller payloads are always stored.
    ``captured`` is the capture time in ISO 8601. Spark's text writer stores
    the bytes, so files go to any storage Spark can write.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long_enough = known.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = store(
        long_enough.join(firsts, "digest").where("page_id <> first").select("page_id", "first").distinct(), "revisits"
    )
    rows = known.join(revisits, "page_id", "left")
    is_revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_CRLF * 2),
    )
    stored = F.when(is_revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _header("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("first").cast("string"), F.lit(">"))),
        _header("WARC-Date", F.lit(captured)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(http) + F.octet_length(stored)),
        F.lit(_CRLF),
        http,
        stored,
    )
    rows.select(record.alias("value")).write.option("lineSep", _CRLF * 2).option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


@dataclass
class Record:
    """A checked record, or with ``problem`` a byte range that holds none."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0
    payload_digest: str | None = None


class _Damaged(Exception):
    pass


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split(_CRLF)[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The record whose version line is at ``at``, and where it ends, its closing blank lines included."""
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise _Damaged("no end of header")
    headers = _headers(data[at:head_end])
    # A value may end like a version line, but only a new record has its type and length after that.
    inner = _VERSION_LINE.search(data, at + 1, head_end)
    if inner and {"warc-type", "content-length"} <= _headers(data[inner.start() : head_end]).keys():
        raise _Damaged("another record starts within the header")
    size = headers.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise _Damaged("no content length")
    start, end = head_end + 4, head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise _Damaged("content length does not meet the record's end")
    payload, full = data[start:end], None
    if headers.get("content-type", "").startswith("application/http"):
        http_end = payload.find(b"\r\n\r\n")
        if http_end < 0:
            raise _Damaged("no end of HTTP header")
        full = _headers(payload[:http_end]).get("content-length")
        payload = payload[http_end + 4 :]
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "revisit":
        count = int(full) if full and full.isdigit() else 0
    else:
        count, own = len(payload), hashlib.sha256(payload).hexdigest()
        if algorithm == "sha256" and digest != own:
            raise _Damaged("payload does not match its digest")
        digest = own
    return Record(at, end + 4 - at, None, headers, payload, count, digest or None), end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """All that the gzip member at ``at`` still unpacks to, where that ends, and what is wrong there, if anything."""
    unpacker, parts, step = zlib.decompressobj(31), [], _UNPACK_BYTES
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), at, "gzip member is cut off"
        before, packed = unpacker.copy(), data[at : at + step]
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), at, f"gzip member: {error}"
            # An error takes the whole step's output with it, so go on from before it in single bytes.
            unpacker, step = before, 1
            continue
        at += len(packed)
    return b"".join(parts), at - len(unpacker.unused_data), None


def _parse_member(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """The records of the gzip member at ``at`` with the gaps between them, where they end, and what broke the member off."""
    content, end, broken = _unpack(data, at)
    found = list(_salvage(content, _VERSION_LINE))
    if broken and found and not found[-1].headers.get("warc-payload-digest", "").startswith("sha256:"):
        # Neither a checksum nor a next record confirms one that reaches to the break.
        found[-1].problem = broken
    if all(r.problem for r in found) and (found or broken):
        raise _Damaged(broken or found[0].problem)
    if broken:
        while found[-1].problem:
            found.pop()
        # The damage may lie far before the byte that shows it, and another member between them: go back to the
        # last intact record. Its last byte is left out, as unpacking it could read on into what follows.
        unpacker = zlib.decompressobj(31)
        unpacker.decompress(memoryview(data)[at:], found[-1].offset + found[-1].length - 1)
        end = len(data) - len(unpacker.unconsumed_tail)
    for record in found:
        if record.problem:
            record.problem += f", in bytes {record.offset} to {record.offset + record.length} of the unpacked gzip member"
        record.offset, record.length = at, end - at
    return found, end, broken


def _salvage(data: bytes, starts: re.Pattern[bytes]) -> Iterator[Record]:
    """Intact records, which begin where ``starts`` matches, and the gaps between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        start, broken = starts.match(data, at), None
        try:
            if start is None:
                raise _Damaged("no record starts here")
            if data[at] == 0x1F:
                found, end, broken = _parse_member(data, at)
            else:
                record, end = _parse(data, at)
                found = [record]
        except _Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            later = starts.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield Record(gap, at - gap, problem)
            gap = None
        yield from found
        at = end
        if broken:
            gap, problem = end, broken
    if gap is not None:
        yield Record(gap, len(data) - gap, problem)


def read_records(data: bytes) -> Iterator[Record]:
    """Every intact record of an archive file, plain or with gzip members, and the gaps between them.

    A record counts as intact if its length leads to its end and its payload
    has the stated digest, if any. Where that fails, the search goes on byte
    by byte for the next gzip member or version line that starts an intact
    record; the bytes passed over come out as one record with ``problem`` set.
    An archive embedded in the payload of a damaged record is therefore
    recovered as records of its own.

    A gzip member may hold any number of records. They are searched in the
    same way, in as much as can be unpacked, and have the member's offset and
    length. A gap between them has these too, and ``problem`` tells its place
    in the unpacked bytes. Where a member breaks off, the gap begins after its
    last intact record. A record that reaches to the break counts as intact only
    with a SHA-256 digest.
    """
    return _salvage(data, _RECORD_START)


def _reader(with_payload: bool):
    names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows), kinds)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, held = [], 0
                for r in read_records(content.as_py()):
                    get = r.headers.get
                    rows.append(
                        (path.as_py(), r.offset, r.length, r.problem, get("warc-type"), get("warc-record-id"),
                         get("warc-refers-to"), get("warc-target-uri"), r.payload_digest, r.payload_bytes,
                         r.payload if with_payload else None)
                    )
                    held += len(r.payload) * with_payload + 500
                    if held > 8_000_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return read


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archive files below ``path``, with the columns of READ_SCHEMA.

    Damaged stretches are rows of their own: ``problem`` says what failed, and
    ``file``, ``offset`` and ``length`` give the quarantined bytes. Files are
    read in parallel, each by one task and into memory, so archives should
    stay around a gigabyte at most.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("path", "content").mapInArrow(_reader(with_payload), READ_SCHEMA)


def page_id_of(record_id: str) -> F.Column:
    """The page id in a column of record ids made by write_archives; null where there is none."""
    return F.expr(f"try_cast(regexp_extract({record_id}, '^<{RECORD_ID}(.*)>$', 1) as bigint)")
