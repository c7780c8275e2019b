"""Web pages as WARC archives with an index, and reads by byte range.

Every task writes one archive, each record a gzip member of its own, and returns an index row per
record: file, offset, length, URL and payload digest. The index is a table, so records are found
without opening an archive. Reading sorts the selected index rows by place and joins neighbouring
records to one read. An archive counts only if the index names it; what a failed task left behind
is never read.

Of records with equal payloads of at least ``shared_bytes``, the one with the smallest id holds the
payload and the others refer to it as revisits. A missing payload is empty. Rows that repeat the
smallest id all hold the payload; rows without an id refer to one that has an id, if there is one.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import run_folder, stored

INDEX = ("page_id long, url string, payload_digest string, record_type string, file string, "
         "offset long, length long")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit with only its headers."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def read_record(packed: bytes) -> dict:
    """A record's fields; the digest and size of a response are those of the payload that is read."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "<urn:page:>")[10:-1]) else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": len(payload) if response else int(http.rsplit(b": ", 1)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if response
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if response else None}


def write_archives(pages: DataFrame, shared_bytes: int = 100) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` to archives in the shared folder; returns their index."""
    folder = run_folder(pages.sparkSession, "web-archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= shared_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, file = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            index = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page_id, url, html, digest, refers_to = row
                if out is None:
                    system, path = fs.FileSystem.from_uri(file)
                    out = system.open_output_stream(path, compression=None)
                record = warc_record(page_id, url, html.encode(), digest, refers_to, date)
                out.write(record)
                index.append((page_id, url, digest, "response" if refers_to is None else "revisit",
                              file, offset, len(record)))
                offset += len(record)
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), _INDEX.types, strict=True)], schema=_INDEX)
        if out is not None:
            out.close()

    return stored(revisits.mapInArrow(write, INDEX), "web-archives")


_INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])


def joined_ranges(places: list[tuple[str, int, int]], gap: int, most: int) -> Iterator[tuple[int, int]]:
    """Groups of sorted (file, offset, length) that one read covers, as first and end position."""
    start = 0
    for i in range(1, len(places) + 1):
        if i == len(places) or places[i][0] != places[start][0] or (
                places[i][1] - places[i - 1][1] - places[i - 1][2] > gap
                or places[i][1] + places[i][2] - places[start][1] > most):
            yield start, i
            start = i


def read_archives(selected: DataFrame, gap: int = 1 << 16, most: int = 1 << 23) -> DataFrame:
    """The records that index rows name. One read skips at most ``gap`` bytes and takes up to ``most``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for start, end in joined_ranges(places, gap, most):
                system, path = fs.FileSystem.from_uri(places[start][0])
                base = places[start][1]
                with system.open_input_file(path) as file:
                    data = file.read_at(places[end - 1][1] + places[end - 1][2] - base, base)
                yield pa.RecordBatch.from_pylist(
                    [read_record(data[at - base:at - base + n]) for _, at, n in places[start:end]], schema=_RECORD)

    sized = selected.select("file", "offset", "length")
    return (sized.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD))
