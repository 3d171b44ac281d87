"""Web pages in WARC archives: written with segments, read back and reassembled.

A page becomes a ``response`` record whose block is an HTTP response in chunked
transfer coding. Blocks above ``SEGMENT_BYTES`` are split: ``continuation`` records
name the first record, their number and, in the last one, the total length. A page
whose payload equals that of an earlier page becomes a ``revisit`` without a body.

Reading groups the segments of a record by the identifier of its first record,
orders them by number, checks the total length and decodes the chunks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import text_batches

# Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 5_000
_END = "\r\n\r\n"  # closes every record
_DATE = "2024-01-01T00:00:00Z"


# ---------------------------------------------------------------- one record

def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunked transfer coding."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (body[i:i + size] for i in range(0, len(body), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """The body of ``data`` in chunked transfer coding."""
    out, at = [], 0
    while True:
        line = data.index(b"\r\n", at)
        size = int(data[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(data[line + 2:line + 2 + size])
        if len(out[-1]) != size or data[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("chunk shorter than its size says")
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    named = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int, url: str | None, body: bytes, same_as: int | None) -> Iterator[bytes]:
    """The records of a page, without their closing blank lines. ``same_as`` is the
    earlier page with the same payload, if any."""
    first = f"<urn:uuid:{uuid.uuid4()}>"
    uri = (url or "").replace("\r", "%0D").replace("\n", "%0A") or None
    common = {"WARC-Date": _DATE, "WARC-Target-URI": uri, "Page-ID": page_id}
    digest = f"sha256:{hashlib.sha256(body).hexdigest()}"
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    kind = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
    if same_as is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": first, **common, **kind, "Refers-To-Page-ID": same_as,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                      f"{http}Content-Length: {len(body)}\r\n\r\n".encode())
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(body)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record({"WARC-Type": "response", "WARC-Record-ID": first, **common, **kind,
                   "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], start=2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", **common,
                       "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": first,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) != int(headers["content-length"]):
            raise ValueError("archive ends inside a record")
        yield headers, block


def payload(block: bytes) -> tuple[bytes, int]:
    """The decoded body of an HTTP response, and its full size by the headers where
    the body was left out."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(x.split(b": ", 1) for x in head.lower().split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") == b"chunked":
        body = unchunked(body)
        return body, len(body)
    return body, int(fields.get(b"content-length", len(body)))


# ---------------------------------------------------------------- tables

def with_duplicates(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add same_as: the smallest page_id with an equal payload of at least
    ``min_bytes``, for every page but that one."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("_digest"))
    first = (rows.filter(F.octet_length("html") >= min_bytes).groupBy("_digest")
             .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .filter("_n > 1").withColumnRenamed("_digest", "_same"))
    joined = rows.join(first, F.col("_digest") == F.col("_same"), "left")
    return joined.select("page_id", "url", "html", F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("same_as"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files to the new folder ``path``.

    A NULL html is an empty payload. Spark's text writer stores the records, so any
    file system that Spark can reach will do, and a failed task leaves no file behind.
    """
    text_batches(pages.sparkSession)

    def records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"record": [
                r for i, url, html, of in zip(pdf["page_id"], pdf["url"], pdf["html"], pdf["same_as"])
                for r in page_records(int(i), url, html.encode("utf-8", "surrogatepass"), None if of is None else int(of))]})

    # As a number, a column with NULLs would reach pandas in floating point and lose digits.
    written = with_duplicates(pages).withColumn("same_as", F.col("same_as").cast("string")).mapInPandas(records, "record binary")
    (written.select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


_RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "digest string, payload binary")
_SEGMENT = _RECORD + ", origin string, segment int, total bigint, block binary"


def _whole(headers: dict[str, str], block: bytes) -> dict[str, object]:
    body, size = payload(block)
    refers_to = headers.get("refers-to-page-id")
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if headers["warc-type"] == "response" and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"payload of page {headers['page-id']} differs from its digest")
    return {"page_id": int(headers["page-id"]), "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "refers_to": refers_to and int(refers_to),
            "payload_bytes": size, "digest": digest, "payload": body}


def _frame(rows: list[dict[str, object]], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=columns, dtype=object)
    for c in out.columns.intersection(["page_id", "refers_to", "payload_bytes", "segment", "total"]):
        out[c] = out[c].astype("Int64")
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record in the archives under ``path``: page_id, url,
    record_type, refers_to, payload_bytes, digest and payload (empty for revisits).

    A record with a missing segment, a wrong length or digest fails the job.
    """
    columns = [c.split()[0] for c in _SEGMENT.split(", ")]

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                rows, size = [], 0
                for h, block in read_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    if "warc-segment-number" in h:
                        total = h.get("warc-segment-total-length")
                        rows.append({"origin": h.get("warc-segment-origin-id", h["warc-record-id"]),
                                     "segment": int(h["warc-segment-number"]), "total": total and int(total),
                                     "block": block, "page_id": int(h["page-id"]), "url": h.get("warc-target-uri"),
                                     "digest": h.get("warc-payload-digest")})
                    else:
                        rows.append(_whole(h, block))
                    size += len(block)
                    if size > 1 << 23:
                        yield _frame(rows, columns)
                        rows, size = [], 0
                yield _frame(rows, columns)

    def join(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                block = b"".join(p["block"] for p in r.parts)
                numbers = [p["segment"] for p in r.parts]
                if numbers != list(range(1, len(numbers) + 1)) or len(block) != r.total:
                    raise ValueError(f"segments of page {r.page_id} are incomplete")
                rows.append(_whole({"warc-type": "response", "page-id": r.page_id, "warc-payload-digest": r.digest,
                                    **({"warc-target-uri": r.url} if r.url else {})}, block))
            yield _frame(rows, columns[:7])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    # Both branches read the archives; only segments, the rare case, are shuffled.
    parsed = files.mapInPandas(parse, _SEGMENT)
    whole = parsed.filter("origin IS NULL").select(*columns[:7])
    split = (parsed.filter("origin IS NOT NULL").groupBy("origin")
             .agg(F.max("page_id").alias("page_id"), F.max("url").alias("url"), F.max("digest").alias("digest"),
                  F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts")))
    return whole.unionByName(split.mapInPandas(join, _RECORD))
