"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own. A seek table at the end of
each bundle lists the frames, and an index maps every record to its frame and its place there, so
one record is read without the rest of the bundle. Bundles are written by the tasks to one shared
folder; only those that the index lists count, so a task that is run again does no harm.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import stored

FRAME = 1 << 20  # bytes of records per frame, before compression
LEAST_REVISIT = 1000  # smaller payloads are always stored
INDEX = (
    "page_id bigint, bundle string, frame_start bigint, frame_size bigint, record_start bigint, record_size bigint"
)
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def located(address: str) -> tuple[FileSystem, str]:
    """The file system of an address that Spark can write to, and the path in it.

    Spark's ``s3a`` and ``s3n`` are ``s3`` here.
    """
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of every frame, then the footer."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body) + len(footer)) + body + footer


def read_seek_table(file) -> list[tuple[int, int]]:
    """Compressed and plain size of every frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    file.seek(size - 9 - 8 * count)
    return list(struct.iter_unpack("<II", file.read(8 * count)))


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit names the record that holds its payload and stores none."""
    revisit = page["refers_to"] is not None
    block = _HTTP + (b"" if revisit else page["payload"])
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Payload-Length": page["size"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        head["WARC-Target-URI"] = page["url"].replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": _REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` as a row of RECORDS, and where the next one begins."""
    body = data.index(b"\r\n\r\n", start) + 4
    head = dict(line.split(": ", 1) for line in data[start:body].decode().split("\r\n")[1:] if line)
    end = body + int(head["Content-Length"])
    payload = data[data.index(b"\r\n\r\n", body) + 4 : end]
    page_id = head["WARC-Record-ID"][len("<urn:page:") : -1]
    row = {"page_id": int(page_id) if page_id else None, "url": head.get("WARC-Target-URI")}
    if head["WARC-Type"] == "revisit":
        row |= {
            "refers_to": int(head["WARC-Refers-To"][len("<urn:page:") : -1]),
            "payload_bytes": int(head["Payload-Length"]),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": None,
        }
    else:
        digest = hashlib.sha1(payload).hexdigest()
        if head["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"page {page_id}: the payload does not match its digest")
        row |= {"refers_to": None, "payload_bytes": len(payload), "payload_digest": digest, "payload": payload}
    return row | {"record_type": head["WARC-Type"]}, end + 4


def write_bundles(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Archive every row of ``pages`` under ``folder`` and return the index of the records.

    Of pages with equal payloads of at least LEAST_REVISIT bytes, the one with the largest id is
    stored and the others refer to it; a page without an id is always stored. Null pages have an
    empty payload. Rows that repeat the id of the stored page are stored again.
    """
    payload = F.coalesce(F.col(f"`{html_column}`").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(f"`{id_column}`").cast("bigint").alias("page_id"),
        F.col(f"`{url_column}`").cast("string").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.sha2(payload, 256).alias("content"),
        F.octet_length(payload).cast("bigint").alias("size"),
    )
    originals = stored(
        rows.filter(F.col("size") >= LEAST_REVISIT)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    linked = (
        rows.join(originals, "content", "left")
        .withColumn("refers_to", refers_to)
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .select("page_id", "url", "digest", "size", "refers_to", "payload")
    )
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = located(folder)
        system.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.zst"
        compressor = zstandard.ZstdCompressor(level=3)
        frames: list[tuple[int, int]] = []
        waiting: list[tuple[int | None, bytes]] = []
        index: list[tuple] = []
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:

            def close_frame() -> None:
                data = b"".join(item for _, item in waiting)
                frame = compressor.compress(data)
                start = 0
                for page_id, item in waiting:
                    index.append((page_id, f"{folder}/{name}", out.tell(), len(frame), start, len(item)))
                    start += len(item)
                out.write(frame)
                frames.append((len(frame), len(data)))
                waiting.clear()

            size = 0
            for batch in batches:
                for row in range(batch.num_rows):
                    page = {column: batch.column(column)[row].as_py() for column in batch.schema.names}
                    waiting.append((page["page_id"], record(page, date)))
                    size += len(waiting[-1][1])
                    if size >= FRAME:
                        close_frame()
                        size = 0
            if waiting:
                close_frame()
            out.write(seek_table(frames))
        if index:
            names = [column.split()[0] for column in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*index, strict=True)], names)

    return stored(linked.mapInArrow(write, INDEX), "warc-index")


def read_record(entry: dict) -> dict:
    """The record that a row of the index points to, reading only its frame."""
    system, path = located(entry["bundle"])
    with system.open_input_file(path) as file:
        file.seek(entry["frame_start"])
        frame = zstandard.ZstdDecompressor().decompress(file.read(entry["frame_size"]))
    return parse(frame, entry["record_start"])[0]


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` lists, as RECORDS; revisits carry no payload."""
    bundles = stored(index.select("bundle").distinct(), "warc-bundles")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, RECORDS.split(", "))])
        for batch in batches:
            for bundle in batch.column(0).to_pylist():
                system, path = located(bundle)
                with system.open_input_file(path) as file:
                    table = read_seek_table(file)
                    file.seek(0)
                    for packed, _ in table:
                        data = zstandard.ZstdDecompressor().decompress(file.read(packed))
                        rows, at = [], 0
                        while at < len(data):
                            row, at = parse(data, at)
                            rows.append({name: row[name] for name in names})
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORDS)
