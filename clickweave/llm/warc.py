"""Web captures written as WARC archives and assembled again.

Each capture is three records of one archive: a request, a response (or a revisit,
where another capture holds the same payload) and metadata. The request and the
metadata name the response they belong to in ``WARC-Concurrent-To``; reading joins
the records on it into one nested row per capture.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BufferedReader
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import map_batches, named, settled, slices, utf8_texts
from clickweave.llm.store import make_folder, new_file, open_store
from clickweave.session import scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2026-01-01T00:00:00Z"
COMPRESSION = 1

RECORD = ("record_id string, type string, concurrent_to string, target_uri string, payload_digest string, "
          "payload_bytes long, fields map<string,string>")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return b32encode(sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, headers: dict[str, str], block: bytes) -> bytes:
    """One gzip member holding one record."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": CAPTURED, **headers,
             "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode()
    return gzip.compress(b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def _capture(address: str, number: int, page_id: int | None, url: str, payload: bytes, first_id: int | None,
             revisit: bool) -> bytes:
    ids = {kind: f"urn:uuid:{uuid5(NAMESPACE_URL, f'{address}#{number}/{kind}')}" for kind in ("request", "response", "metadata")}
    # A header value ends with its line.
    target = {"WARC-Target-URI": " ".join(url.split())}
    linked = target | {"WARC-Concurrent-To": f"<{ids['response']}>"}
    digest = target | {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if revisit:
        middle = _record("revisit", ids["response"], digest | {"WARC-Profile": REVISIT_PROFILE}, http)
    else:
        middle = _record("response", ids["response"], digest, http + payload)
    about = {"page_id": page_id, "refers_to": first_id if revisit else None}
    notes = "".join(f"{k}: {v}\r\n" for k, v in about.items() if v is not None).encode()
    return (_record("request", ids["request"], linked | {"Content-Type": "application/http; msgtype=request"},
                    b"GET / HTTP/1.1\r\n\r\n")
            + middle + _record("metadata", ids["metadata"], linked | {"Content-Type": "application/warc-fields"}, notes))


def write_archives(pages: DataFrame, folder: str | None = None, revisit_from: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes every page to archives in ``folder`` (a new one in the session's shared
    folder by default) and returns their ``address``es and numbers of ``captures``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    smallest id is written as response and the others as revisits of it; rows that
    repeat that id all become responses, and so do all rows of a group without ids.
    Null payloads and urls are empty.
    """
    folder = make_folder(folder or scratch_path(pages.sparkSession, "archives"))
    payload = F.encode(F.coalesce(named(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(named(id_col).cast("long").alias("page_id"), named(url_col).alias("url"),
                        named(payload_col).alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).alias("size"))
    firsts = settled(rows.where(F.col("size") >= revisit_from).groupBy("digest")
                     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "repeated-payloads")
    marked = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "first_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, number = new_file(folder, ".warc.gz"), 0
        store, path = open_store(address)
        with store.open_output_stream(path, compression=None) as file:
            for batch in batches:
                for piece in slices(batch, 2):
                    ids, urls, firsts = (piece.column(i).to_pylist() for i in (0, 1, 3))
                    for page_id, url, text, first in zip(ids, urls, utf8_texts(piece.column(2)), firsts, strict=True):
                        file.write(_capture(address, number, page_id, url or "", text, first,
                                            first is not None and page_id != first))
                        number += 1
        yield pa.RecordBatch.from_pylist([{"address": address, "captures": number}])

    return settled(map_batches(marked, write, "address string, captures long"), "archive-list")


def _headers(file: BufferedReader) -> dict[str, str]:
    lines = iter(lambda: file.readline().rstrip(b"\r\n"), b"")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode("utf-8", "replace").partition(":") for line in lines)}


def parse_records(file: BufferedReader, with_payload: bool = False) -> Iterator[dict]:
    """The records of an uncompressed archive stream, one at a time."""
    while version := file.readline():
        if not version.strip():
            continue  # records end with empty lines
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _headers(file)
        block = file.read(int(head["content-length"]))
        kind = head["warc-type"]
        row = {"record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
               "target_uri": head.get("warc-target-uri"), "payload_digest": None, "payload_bytes": None, "fields": []}
        if kind == "metadata":
            row["fields"] = [tuple(x.strip() for x in line.split(":", 1)) for line in block.decode().splitlines() if ":" in line]
        elif kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                row |= {"payload_digest": payload_digest(payload), "payload_bytes": len(payload)}
            else:  # the payload is elsewhere; its headers are here
                length = next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                row |= {"payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                        "payload_bytes": int(length.partition(b":")[2])}
            if with_payload:
                row["payload"] = payload if kind == "response" else None
        yield row


def read_records(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives at ``address``; streams each archive.

    Digests and sizes of responses are computed from the payload that was read.
    """
    names = ["record_id", "type", "concurrent_to", "target_uri", "payload_digest", "payload_bytes", "fields"]
    types = [*[pa.string()] * 5, pa.int64(), pa.map_(pa.string(), pa.string())]
    if with_payload:
        names, types = [*names, "payload"], [*types, pa.binary()]
    arrow = pa.schema(list(zip(names, types, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                store, path = open_store(address)
                with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as file:
                    rows, size = [], 0
                    for row in parse_records(file, with_payload):
                        rows.append(row)
                        size += 500 + len(row.get("payload") or b"")
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    schema = RECORD + (", payload binary" if with_payload else "")
    # As many tasks as archives: the rows are tiny, the files they name are not.
    return map_batches(archives.select("address").repartition(max(1, archives.count())), read, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with nested ``response`` (or revisit), ``request`` and
    ``metadata``; the last two are null where no record names the response."""
    whole = F.struct(*records.columns)
    answers = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"), whole.alias("response"))
    parts = (records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
             .groupBy(F.col("concurrent_to").alias("capture"))
             .agg(*(F.first(F.when(F.col("type") == kind, whole), ignorenulls=True).alias(kind)
                    for kind in ("request", "metadata"))))
    return answers.join(parts, "capture", "left").select("response", "request", "metadata")


def describe_captures(captures: DataFrame) -> DataFrame:
    """Per capture: the page, its payload's size and digest, and what it revisits."""
    notes = F.col("metadata.fields")
    return captures.select(
        notes["page_id"].cast("long").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        notes["refers_to"].cast("long").alias("refers_to"))
