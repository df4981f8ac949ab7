"""Web archives: writing pages as WARC, making monolithic gzip files seekable, and reading them back.

A file compressed as one gzip stream can only be read from its start. ``normalise`` inflates such a
stream once, writes every record as a gzip member of its own and puts an index of offsets beside the
file, so that any record can be read alone.

Files go to a shared folder that executors can write, through Arrow's file systems (local paths,
file:, hdfs:, s3: and others). A task names its files afresh on every attempt and reports them in its
result rows, so files of lost attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.session import fresh_folder, materialize

FILE_BYTES = 256 << 20
_GZIP = 31  # zlib's window setting for gzip framing
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, refers_to: of equal payloads the one with the largest page_id is stored.

    ``refers_to`` is that id for all others and null for stored payloads and those under ``least_bytes``.
    A null html is an empty payload; rows with a null page_id refer to any that has one.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (rows.filter(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers = F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": date, "WARC-Target-URI": " ".join((url or f"urn:page:{page_id}").split()),
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"))


def _headers(block: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8", "replace").split("\r\n")[1:]) if k}


def write_streams(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """path of every file written: ``pages`` (see ``mark_revisits``) as WARC, one gzip stream a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, paths, size, packer = None, [], 0, None
        for b in batches:
            for i in range(len(b)):
                if out is None:
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out, size, packer = store.open_output_stream(f"{root}/{paths[-1][len(folder) + 1:]}", compression=None), 0, zlib.compressobj(1, wbits=_GZIP)
                record = _record(*(b.column(k)[i].as_py() for k in range(4)), date)
                out.write(packer.compress(record))
                size += len(record)
                if size >= FILE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string")


def _inflate(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file, whether it is one stream or many members."""
    packer = zlib.decompressobj(_GZIP)
    while chunk := source.read(1 << 20):
        while chunk:
            yield packer.decompress(chunk)
            chunk = packer.unused_data
            if packer.eof:
                packer = zlib.decompressobj(_GZIP)


def _split(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's headers and its whole bytes; a record that the stream cuts off is an error."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while fill(1):
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                raise ValueError("the archive ends within a record's headers")
        head = _headers(bytes(held[:end]))
        size = end + 4 + int(head["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield head, bytes(held[:size])
        del held[:size]


def normalise(streams: DataFrame, folder: str) -> DataFrame:
    """path, index: for every archive in ``streams`` (path) a copy with a gzip member per record.

    The index is a JSON line per record: offset, length, type, uri and digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for b in batches:
            for path in b.column(0).to_pylist():
                name, offset = uuid.uuid4().hex, 0
                origin, place = fs.FileSystem.from_uri(path)
                with origin.open_input_stream(place, compression=None) as source, \
                        store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out, \
                        store.open_output_stream(f"{root}/{name}.index.jsonl", compression=None) as index:
                    for head, record in _split(_inflate(source)):
                        packer = zlib.compressobj(6, wbits=_GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        entry = {"offset": offset, "length": len(member), "type": head.get("warc-type"),
                                 "uri": head.get("warc-target-uri"), "digest": head.get("warc-payload-digest")}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}.warc.gz"]), pa.array([f"{folder}/{name}.index.jsonl"])],
                                                 ["path", "index"])

    return streams.select("path").mapInArrow(run, "path string, index string")


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_records(archives: DataFrame) -> DataFrame:
    """page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload of every indexed record.

    Size and digest are those of the full payload: measured for responses, as recorded for revisits,
    whose payload is null. Each record is read by its offset, alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for b in batches:
            for path, index in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source, store.open_input_stream(fs.FileSystem.from_uri(index)[1], compression=None) as lines:
                    rows, size = [], 0
                    for entry in map(json.loads, lines.read().splitlines()):
                        record = zlib.decompress(source.read_at(entry["length"], entry["offset"]), _GZIP)
                        head, _, block = record.partition(b"\r\n\r\n")
                        head = _headers(head)
                        http, _, payload = block[:-4].partition(b"\r\n\r\n")
                        whole = head["warc-type"] == "response"
                        rows.append((_page(head["warc-record-id"]), head["warc-target-uri"],
                                     len(payload) if whole else int(_headers(http)["content-length"]),
                                     base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole
                                     else head["warc-payload-digest"].removeprefix("sha1:"),
                                     head["warc-type"], _page(head.get("warc-refers-to")), payload if whole else None))
                        size += len(payload)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("path", "index").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """path, index of seekable archives that hold every row of ``pages`` (page_id, url, html)."""
    spark = pages.sparkSession
    streams = materialize(write_streams(mark_revisits(pages, least_bytes), fresh_folder(spark, "streams")), "stream-list")
    count = streams.count()
    return materialize(normalise(streams.repartition(max(1, count)), fresh_folder(spark, "archives")), "archive-list")
