"""WARC archives of web pages: writing with revisit records, and a reader that salvages damage.

The reader takes plain and gzip-compressed archives.  When a record fails its
checks, it looks for the next gzip member or version line, goes on from there,
and reports the bytes in between as a gap.  A damaged gzip member is one gap,
but the intact records before the damage are kept.
"""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.text import materialize

RECORD_END = b"\r\n\r\n"
GZIP_MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"WARC/\d\.\d\r\n|\x1f\x8b\x08")
LEAST_REVISIT = 0
RECORDS_PER_FILE = 5_000
READ_BYTES = 1 << 16
FOLD = re.compile(rb"\r\n[ \t]+")
DIGESTS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
TYPES = ("response", "revisit")

RECORD_SCHEMA = "archive string, at long, length long, gap string, record_type string, record_id string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Record:
    """One record, or with ``gap`` set the reason why a stretch of bytes was given up."""

    at: int
    length: int
    gap: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes = b""
    checked: bool = False  # the payload has the digest that the header gives


def _has_digest(payload: bytes, label: str) -> bool | None:
    """Whether ``label`` (``algorithm:value``, in hexadecimal, base32 or base64) is the payload's digest; None for other algorithms."""
    algorithm, _, value = label.partition(":")
    algorithm, value = algorithm.strip().lower().replace("-", ""), value.strip().rstrip("=")
    if algorithm not in DIGESTS:
        return None
    found = hashlib.new(algorithm, payload).digest()
    base32, base64_ = (encode(found).decode().rstrip("=") for encode in (base64.b32encode, base64.b64encode))
    return value.lower() == found.hex() or value.upper() == base32 or value == base64_


def format_record(headers: dict[str, object], payload: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(payload)}", "", ""]).encode() + payload


def _plain_record(data: bytes, at: int) -> Record:
    """The record whose version line starts at ``at``; ValueError says which check failed."""
    end = data.find(RECORD_END, at)
    if end < 0:
        raise ValueError("header without end")
    headers = {}
    for line in FOLD.sub(b" ", data[at:end]).split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("malformed header line")
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = end + len(RECORD_END)
    stop = start + int(headers["content-length"])
    if data[stop : stop + len(RECORD_END)] != RECORD_END:
        raise ValueError("record does not end where its length says")
    payload = data[start:stop]
    matches = _has_digest(payload, headers.get("warc-block-digest", ""))
    if matches is False:
        raise ValueError("digest does not match")
    return Record(at, stop + len(RECORD_END) - at, None, headers, payload, bool(matches))


def write_member(record: bytes) -> bytes:
    """A record as a gzip member of its own; the bytes always end in a zero.

    A member ends in the high byte of its length, which is zero below 16 MB.
    Longer records are followed by an empty member.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _read_member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content of the gzip member that starts at ``at``, and where it ends."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut short")
        piece = data[at : at + READ_BYTES]
        parts.append(member.decompress(piece))
        at += len(piece)
    return b"".join(parts), at - len(member.unused_data)


def _records_before_damage(data: bytes, at: int) -> list[Record]:
    """Intact records of a gzip member that can't be read to its end.

    If the archive just stops, all that was decompressed is right.  Otherwise
    wrong bytes may precede the place where they are noticed, so only records
    with a matching digest count.
    """
    member, parts, broken = zlib.decompressobj(31), [], False
    while at < len(data) and not member.eof and not broken:
        piece, before = data[at : at + READ_BYTES], member.copy()
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            broken = True
            with contextlib.suppress(zlib.error):  # up to the very byte that fails
                for i in range(len(piece)):
                    parts.append(before.decompress(piece[i : i + 1]))
        at += len(piece)
    return [r for r in read_records(b"".join(parts)) if r.gap is None and (r.checked or not broken)]


def read_records(data: bytes) -> Iterator[Record]:
    """All intact records of an archive and the gaps between them, in order.

    Offsets inside a gzip member count from its decompressed start.
    """
    at, bad, reason = 0, None, ""
    while at < len(data):
        found: list[Record] = []
        try:
            if data.startswith(GZIP_MEMBER, at):
                inner, after = _read_member(data, at)
                found = list(read_records(inner))
            elif START.match(data, at):
                found = [_plain_record(data, at)]
                after = at + found[0].length
            else:
                raise ValueError("neither a version line nor a gzip member")
        except (ValueError, zlib.error) as e:
            kept = _records_before_damage(data, at) if data.startswith(GZIP_MEMBER, at) else []
            if kept and bad is not None:
                yield Record(bad, at - bad, reason)
                bad = None
            yield from kept
            if bad is None:
                bad, reason = at, str(e)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield Record(bad, at - bad, reason)
            bad = None
        yield from found
        at = after
    if bad is not None:
        yield Record(bad, len(data) - bad, reason)


def write_archives(pages: DataFrame, path: str, least_revisit: int = LEAST_REVISIT, per_file: int = RECORDS_PER_FILE) -> None:
    """Write (page_id, url, html) rows as WARC files into the new folder ``path``.

    Every record is a gzip member of its own, so damage to one spares the others.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest page_id is a response with the payload; the others are
    revisits that refer to it.  Smaller payloads are always written.  A null
    html is an empty payload.  Pages without an id are responses and are never
    referred to.  Rows that repeat id and payload are alike.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sum"))
    known = materialize(pages.where(F.length("payload") >= least_revisit).where("page_id IS NOT NULL").groupBy("page_id", "sum").agg(F.lit(1).alias("one")))
    last = known.groupBy("sum").agg(F.max("page_id").alias("last"))
    later = known.join(last, "sum").where("page_id < last").select("page_id", "sum", "last")
    marked = pages.join(later, ["page_id", "sum"], "left").select("page_id", "url", "payload", "last")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, payload, other in zip(*(c.to_pylist() for c in batch.columns)):
                block = payload if other is None else b""
                headers = {
                    "WARC-Type": TYPES[other is not None],
                    "WARC-Record-ID": None if page_id is None else f"<urn:page:{page_id}>",
                    "WARC-Target-URI": None if url is None else re.sub(r"\s+", "%20", url),
                    "WARC-Refers-To": None if other is None else f"<urn:page:{other}>",
                    "WARC-Block-Digest": f"sha1:{digest(block)}",
                    "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                    "X-Payload-Length": len(payload),
                }
                out.append(write_member(format_record(headers, block) + RECORD_END)[:-1])
            yield pa.record_batch({"value": pa.array(out, pa.binary())})

    # the text writer works on any file system Spark knows; its separator is the zero that ends every member
    members = marked.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the archives in a folder, one row each.

    A gap has its reason in ``gap`` and the place and number of lost bytes in
    ``at`` and ``length``; all other columns are null there.  An archive
    without bytes has no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for r in read_records(content.as_py()):
                    rows.append((archive.as_py(), r.at, r.length, r.gap, *(_fields(r) if r.gap is None else (None,) * 6)))
                    if len(rows) == 256:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*[!_]*").load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def _fields(r: Record) -> tuple:
    h = r.headers or {}
    length = h.get("x-payload-length", "")
    return (
        h.get("warc-type"),
        h.get("warc-record-id"),
        h.get("warc-refers-to"),
        int(length) if length.isdecimal() else len(r.payload),
        h.get("warc-payload-digest", f"sha1:{digest(r.payload)}").removeprefix("sha1:"),
        r.payload,
    )
