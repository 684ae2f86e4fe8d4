"""Web pages as WARC archives: segmented, chunked records out, whole payloads back.

Each page is an HTTP response in chunked transfer coding. A record longer than
a segment goes on in continuation records, which name the first one as their
origin. Pages whose payload was archived before are revisit records without
one. Reading gathers the segments of a record by origin, orders them by
number, checks number and total length, and then undoes the transfer coding.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .stored import rows, stored

VERSION = b"WARC/1.1"
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
# Records in one archive file, which bounds its size and the memory to read it.
FILE_RECORDS = 2_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "record_id string, record_type string, refers_to string, url string, digest string, "
    "origin string, number int, total long, block binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%X\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer coding; null if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        length = body[at : max(end, at)].split(b";")[0].strip()
        if end < 0 or not re.fullmatch(rb"[0-9A-Fa-f]+", length):
            return None
        size = int(length, 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if len(parts[-1]) < size or body[at : at + 2] != b"\r\n":
            return None
        at += 2


def _record(kind: str, record_id: str, block: bytes, **headers: object) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"}
    lines |= {k.replace("_", "-"): v for k, v in headers.items() if v is not None}
    lines["Content-Length"] = len(block)
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def page_records(
    record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str, segment: int = SEGMENT_BYTES
) -> Iterator[bytes]:
    """The WARC records of one page; ``refers_to`` makes it a revisit."""
    shared = {"WARC_Date": date, "WARC_Target_URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        yield _record(
            "revisit", record_id, status + b"Content-Length: %d\r\n\r\n" % len(payload), **shared, WARC_Payload_Digest=f"sha1:{digest}",
            WARC_Refers_To=f"<{refers_to}>", WARC_Profile=_PROFILE, Content_Type="application/http; msgtype=response",
        )
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        last = number == len(parts) > 1
        yield _record(
            "response" if number == 1 else "continuation", record_id if number == 1 else f"{record_id}:{number}", part, **shared,
            WARC_Payload_Digest=f"sha1:{digest}" if number == 1 else None, WARC_Segment_Number=number if len(parts) > 1 else None,
            WARC_Segment_Origin_ID=f"<{record_id}>" if number > 1 else None, WARC_Segment_Total_Length=len(block) if last else None,
            Content_Type="application/http; msgtype=response" if number == 1 else None,
        )


def write_archives(
    pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_revisit: int = 0, segment: int = SEGMENT_BYTES,
) -> None:
    """Write one page per row of ``pages`` to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id holds the payload and the others are revisits. A null
    payload is empty. A record's id is ``urn:page:``, the page's id (``none``
    for a page without one, which comes last), a colon and the payload's digest, so
    pages that share an id but not their payload stay apart. Rows that repeat
    id and payload are as many records.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    sizable = source.where(F.octet_length("payload") >= least_revisit)
    # Only digests that occur again have revisits; looking them up leaves the payloads in place.
    first = sizable.groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = source.join(broadcast_if_small(stored(first, "first_copies")), "sha", "left").select("id", "url", "payload", "first")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, url, payload, first in rows(batch):
                digest = payload_digest(payload)
                own = f"urn:page:{'none' if key is None else key}:{digest}"
                refers_to = f"urn:page:{first}:{digest}" if first is not None and first != key else None
                records = list(page_records(own, url, payload, digest, refers_to, date, segment))
                # The writer ends each value with the last line break itself.
                yield pa.RecordBatch.from_arrays([pa.array([r[:-2] for r in records], pa.binary())], ["record"])

    written = joined.mapInArrow(encode, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an archive file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if end < 0 or not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers["content-length"])
        yield headers, content[end + 4 : end + 4 + length]
        at = end + 8 + length


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _RECORDS.split(", ")]
    types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch["content"]:
            out = []
            for h, block in parse_archive(content.as_py()):
                bare = {k: h[k].strip("<>") for k in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id") if k in h}
                out.append((
                    bare["warc-record-id"], h["warc-type"], bare.get("warc-refers-to"), h.get("warc-target-uri"),
                    h.get("warc-payload-digest", "").removeprefix("sha1:") or None, bare.get("warc-segment-origin-id", bare["warc-record-id"]),
                    int(h["warc-segment-number"]) if "warc-segment-number" in h else None,
                    int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None, block,
                ))
            for i in range(0, len(out), 500):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[i : i + 500]), types)], names)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for kind, digest, segments, total in zip(*(batch[c] for c in ("record_type", "digest", "segments", "total"))):
            parts = [(s["number"].as_py() or 1, s["block"].as_py()) for s in segments]
            block = b"".join(p for _, p in parts)
            whole = [n for n, _ in parts] == list(range(1, len(parts) + 1)) and (len(parts) == 1 or total.as_py() == len(block))
            head, _, body = block.partition(b"\r\n\r\n")
            length = re.search(rb"(?im)^content-length: *(\d+)", head)
            if kind.as_py() == "revisit":
                found.append((None, int(length[1]) if length else None, digest.as_py(), whole))
                continue
            payload = unchunked(body) if re.search(rb"(?im)^transfer-encoding: *chunked", head) else body
            whole = whole and payload is not None and digest.as_py() in (None, payload_digest(payload))
            found.append((payload, len(payload), payload_digest(payload), True) if whole else (None, None, digest.as_py(), False))
        columns = list(zip(*found)) or [()] * 4
        types = (pa.binary(), pa.int64(), pa.string(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("record_id", "record_type", "refers_to", "url")), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["record_id", "record_type", "refers_to", "url", "payload", "payload_bytes", "payload_digest", "complete"],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit in the archive files of a folder.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload``, ``payload_bytes``, ``payload_digest`` and ``complete``.
    Revisits have no payload but tell its size and digest. A record with
    missing segments, broken framing, a wrong length or a wrong digest is
    incomplete and has no payload. Continuations without an origin are left
    out. Segments may lie in any files and in any order. A record written
    several times is returned as often.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInArrow(_parse, _RECORDS)
    kept = ["record_id", "record_type", "refers_to", "url", "digest"]
    alone = records.where("number is null").select(*kept, F.array(F.struct("number", "block")).alias("segments"), "total")
    pieces = records.where("number is not null").groupBy("origin").agg(
        *[F.max(F.when(F.col("record_type") != "continuation", F.col(c))).alias(c) for c in kept],
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("segments"), F.max("total").alias("total"),
        F.count_if(F.col("number") == 1).alias("times"),
    )
    # Segments alone can't tell which copy they belong to, but each copy has one first segment.
    pieces = pieces.where("record_id is not null").withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("times", F.lit(1)))))
    whole = alone.union(pieces.select(*kept, "segments", "total"))
    return whole.mapInArrow(
        _decode, "record_id string, record_type string, refers_to string, url string, payload binary, payload_bytes long, "
        "payload_digest string, complete boolean",
    )
