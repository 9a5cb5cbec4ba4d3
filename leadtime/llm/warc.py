"""WARC archives of web pages, written and read as streams.

Tasks write one gzip member per record, and read archives into a table of
chunks: record identifier, chunk number and a bounded piece of the payload,
with the size and digest of all that came before it. A payload of any size
passes through without being held as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.joins import broadcast_if_small
from leadtime.session import run_folder
from leadtime.sources.sinks import write_and_reload

CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, chunk_no long, record_type string, target_uri string, refers_to string, chunk binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean, payload_bytes long, payload_digest string"
)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _open(path: str, mode: str):
    """A stream on a path or address of shared storage."""
    store, at = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    if mode == "r":
        return store.open_input_stream(at, compression=None)
    store.create_dir(at.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(at, compression=None)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads, the largest page id, for all others.

    Payloads under ``min_bytes`` never refer. Only digests travel to find the
    repeated payloads; these are then looked up where pages are read. A column
    of that name is replaced. Wholly equal rows with the largest id all are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("_bytes"))
    repeated = digests.filter(F.col("_bytes") >= min_bytes).groupBy("_digest").agg(F.max("page_id").alias("_latest"), F.count("*").alias("_n"))
    # Written first, so that its size check does not hash all payloads once more.
    folder = run_folder(pages.sparkSession, "revisits")
    repeated = broadcast_if_small(write_and_reload(pages.sparkSession, repeated.filter("_n > 1").select("_digest", "_latest"), folder))
    marked = pages.withColumn("_digest", F.sha1(payload)).join(repeated, "_digest", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_latest")), F.col("_latest"))
    return marked.withColumn("refers_to", refers).drop("_digest", "_latest")


def _record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The pieces of one record: headers, the HTTP headers and the payload of a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else len(payload))),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n").encode() + http
    if not revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            yield payload[at : at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as archives; return their ``path`` and ``records``.

    Each attempt at a task writes a file of its own, and the list of files is
    itself written as a table. A lost or repeated task therefore leaves at most
    an unlisted file. Null payloads are empty.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.itertuples():
                out = out or _open(path, "w")
                member = zlib.compressobj(1, wbits=31)
                for piece in _record(row.page_id, row.url, row.html or b"", row.refers_to, date):
                    out.write(member.compress(piece))
                out.write(member.flush())
                n += 1
        if out:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    # Ids pass through pandas as text: a null would turn whole numbers into floats.
    rows = pages.select(F.col("page_id").cast("string"), "url", F.col("html").cast("binary").alias("html"), F.col("refers_to").cast("string"))
    rows.mapInPandas(write, "path string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def _head(stream: BinaryIO) -> list[bytes]:
    """The lines up to and with the next empty one; none at the end of the file."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if line == b"\r\n":
            return lines
    if lines:
        raise EOFError("the archive ends inside a header")
    return lines


def _pieces(stream: BinaryIO, size: int, most: int) -> Iterator[bytes]:
    """The next ``size`` bytes in pieces of ``most``; one empty piece if there are none."""
    if not size:
        yield b""
    while size:
        piece = stream.read(min(size, most))
        if not piece:
            raise EOFError("the archive ends inside a record")
        size -= len(piece)
        yield piece


def _fields(lines: list[bytes]) -> dict[str, str]:
    named = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return {k.strip().lower(): v.strip() for k, _, v in named}


def read_records(raw: BinaryIO, most: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunk rows of one archive. A revisit has one empty chunk, with the full payload's size and digest."""
    stream = gzip.GzipFile(fileobj=raw)
    while head := _head(stream):
        fields, http = _fields(head), _head(stream)
        stored = int(fields["content-length"]) - sum(map(len, http))
        full, digest, seen = int(_fields(http)["content-length"]), hashlib.sha1(), 0
        row = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri")}
        row |= {"refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_bytes": full}
        row["payload_digest"] = fields["warc-payload-digest"].removeprefix("sha1:")
        for no, piece in enumerate(_pieces(stream, stored, most)):
            digest.update(piece)
            seen += len(piece)
            so_far = {"chunk_no": no, "chunk": piece, "bytes_so_far": seen, "digest_so_far": base32_sha1(digest.digest())}
            yield row | so_far | {"is_last": seen == stored}
        stream.read(4)  # the empty lines after a record


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives in ``files`` (path); order chunks by ``chunk_no`` to join them."""
    names = CHUNKS.replace(",", "").split()[::2]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with _open(path, "r") as raw:
                    for row in read_records(raw, chunk_bytes):
                        rows.append(row)
                        size += len(row["chunk"]) + 1000
                        if size > 4 * CHUNK_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    spread = files.select("path").repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, CHUNKS)
