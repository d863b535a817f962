"""Web pages as WARC archives, and a reader that salvages damaged ones.

Each record is compressed as a gzip member of its own, so that damage to one leaves the others
readable. Spark's text writer writes the archives: each is one row. The reader checks each record's
version line, header and length. When a check fails it looks for the next version line, or in a compressed archive for the next member
that unpacks, goes on from there, and reports the bytes in between as a gap. Records before the damage
in a compressed member are read too.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.session import run_dir
from monsoon.sources.tables import read_table

VERSION = "WARC/1.1"
#: Payloads shorter than this are always stored in full.
LEAST_SHARED = 1000
#: Archives are closed at about this many bytes, so that one fits in a task.
FILE_BYTES = 16 << 20
_BREAK = "\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_GZIP = b"\x1f\x8b\x08"
#: Ends the last member in place of a line separator. A member ends with its plain length, whose last
#: byte is zero below 16 MB.
_MEMBER_END = "\0"
_CHUNK = 1 << 12


def _http_head(length) -> F.Column:
    return F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        length.cast("string"),
        F.lit(_BREAK * 2),
    )


def _packed(file_bytes: int):
    """The content of one archive a row, without its last byte: each record as a gzip member that
    ends with ``_MEMBER_END``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        row = lambda: pa.RecordBatch.from_arrays([pa.array([bytes(archive[:-1])], type=pa.binary())], ["archive"])
        for batch in batches:
            for record in batch["record"]:
                member = gzip.compress(record.as_buffer(), mtime=0)
                if member[-1]:  # an empty member behind a long one ends with a zero
                    member += gzip.compress(b"", mtime=0)
                if archive and len(archive) + len(member) > file_bytes:
                    yield row()
                    archive.clear()
                archive += member
        if archive:
            yield row()

    return run


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files to the new folder ``path``,
    each record a gzip member. A file holds up to ``file_bytes``, or one longer record.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the largest id is
    stored, and the others as revisits that refer to it. A null ``html`` is an empty payload; line
    breaks in a url become %0A and %0D. Other columns are ignored. Repeated rows are written as often
    as they occur, and an empty table gives an archive folder without records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html")).select(
        "*", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("length")
    )
    shared = (
        rows.where(F.col("length") >= LEAST_SHARED)
        .groupBy("digest", "length")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.join(shared, ["digest", "length"], "left")
    revisit = F.coalesce(F.col("page_id") < F.col("kept"), F.lit(False))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = _http_head(F.col("length"))
    body = F.when(revisit, head).otherwise(F.concat(head, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK))
    record = F.concat(
        F.lit(VERSION + _BREAK),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(f">{_BREAK}")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                F.lit("WARC-Refers-To: <urn:page:"),
                F.col("kept").cast("string"),
                F.lit(f">{_BREAK}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_BREAK}"),
            ),
        ).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_BREAK}"),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(_BREAK),
        body,
        F.lit(_BREAK * 2),
    )
    archives = rows.select(record.cast("binary").alias("record")).mapInArrow(_packed(file_bytes), "archive binary")
    archives.select(F.col("archive").cast("string").alias("value")).write.option("lineSep", _MEMBER_END).option(
        "maxRecordsPerFile", 1
    ).option("compression", "none").text(path)


def _headers(block: bytes) -> dict[str, str]:
    lines = (x.partition(b":") for x in block.split(b"\r\n") if b":" in x)
    return {a.strip().lower().decode("latin-1"): b.strip().decode("utf-8", "replace") for a, _, b in lines}


def _record_at(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Header, block and end of the record at ``at``, or None if it fails a check."""
    version = _VERSION_LINE.match(data, at)
    close = data.find(b"\r\n\r\n", at) if version else -1
    if close < 0:
        return None
    head = _headers(data[version.end() : close])
    length = head.get("content-length", "")
    end = close + 4 + int(length) if length.isascii() and length.isdigit() and len(length) < 16 else -1
    if end < 0 or data[end : end + 4] != b"\r\n\r\n" or "warc-type" not in head:
        return None
    block = data[close + 4 : end]
    if head["warc-type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        digest = head.get("warc-payload-digest", "").lower()
        if re.fullmatch("sha1:[0-9a-f]{40}", digest) and digest[5:] != hashlib.sha1(payload).hexdigest():
            return None
    return head, block, end + 4


def _unpacked(data: bytes) -> Iterator[tuple[int, int, bytes, bool]]:
    """Byte ranges of a compressed archive, their plain content as far as it unpacks, and whether
    that is all of it."""
    at = 0
    while at < len(data):
        unpack, plain, whole = zlib.decompressobj(31), [], False
        if data.startswith(_GZIP, at):
            try:
                for i in range(at, len(data), _CHUNK):
                    plain.append(unpack.decompress(data[i : i + _CHUNK]))
                    if unpack.eof:
                        end, whole = min(i + _CHUNK, len(data)) - len(unpack.unused_data), True
                        break
            except zlib.error:
                pass
        if not whole:
            end = data.find(_GZIP, at + 1)
            end = len(data) if end < 0 else end
        yield at, end, b"".join(plain), whole
        at = end


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Start, end, header and block of each sound record of a plain or compressed archive, in
    order. A gap that holds no sound record has no header and an empty block."""
    if data.startswith(_GZIP) or (not _VERSION_LINE.match(data) and _GZIP in data and not _VERSION_LINE.search(data)):
        for start, end, plain, whole in _unpacked(data):
            yield from ((start, end, head, block) for _, _, head, block in salvage(plain) if whole or head)
            if not whole:
                yield start, end, None, b""
        return
    at = lost = 0
    while at < len(data):
        found = _record_at(data, at)
        if found:
            if lost < at:
                yield lost, at, None, b""
            head, block, end = found
            yield at, end, head, block
            at = lost = end
        else:
            after = _VERSION_LINE.search(data, at + 1)
            at = after.start() if after else len(data)
    if lost < len(data):
        yield lost, len(data), None, b""


def _page(name: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


_RECORDS = (
    "path string, start long, end long, page_id long, record_type string, url string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORDS.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for start, end, head, block in salvage(content.as_py() or b""):
                if head is None:
                    rows.append((path.as_py(), start, end, None, "gap", None, None, end - start, None, None))
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                kind = head["warc-type"]
                if kind == "revisit":
                    length = int(_headers(http).get("content-length", 0))
                    digest, payload = head.get("warc-payload-digest", "").removeprefix("sha1:"), None
                else:
                    length, digest = len(payload), hashlib.sha1(payload).hexdigest()
                rows.append(
                    (path.as_py(), start, end, _page(head.get("warc-record-id", "")), kind, head.get("warc-target-uri"),
                     _page(head.get("warc-refers-to", "")), length, digest, payload)
                )
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files in ``path``, and one of type ``gap`` for each byte
    range that holds no sound record. ``payload`` is null for revisits and gaps."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, _RECORDS)


def run_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and return what reading them back finds."""
    path = f"{run_dir(spark, 'web-archive')}/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
