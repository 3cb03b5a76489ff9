"""Web archives as seekable Zstandard bundles.

Each page becomes a WARC record. Records are grouped into independent Zstandard frames, and a bundle
ends with the seek table of the seekable format (a skippable frame), so plain Zstandard tools can still
unpack it whole. Writing returns an index of record ids with their frame and the place inside it;
``fetch`` unpacks a single frame to return a record.

Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id holds the
payload as a response; the others are revisits that refer to it and keep only the HTTP headers.

Odd input: a null payload is empty; a null address is left out of the record; a page without an id has an
empty record id and never becomes the response that others refer to; rows that repeat the largest id
are all responses.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import documents
from strata.llm.files import open_store, scratch_folder, written
from strata.session import checkpoint

REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 18
DATE = "2000-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str = DATE) -> bytes:
    """One WARC record; a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": None if url is None else "".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>", "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> Iterator[dict]:
    """The records of an unpacked frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at:body - 4])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        page = lambda name: fields[name][len("<urn:page:"):-1] or None
        response = fields["WARC-Type"] == "response"
        yield {"page_id": page("WARC-Record-ID"), "payload_bytes": int(_fields(data[body:payload - 4])["Content-Length"]),
               "payload_digest": hashlib.sha1(data[payload:end]).hexdigest() if response else fields["WARC-Payload-Digest"][5:],
               "record_type": fields["WARC-Type"], "refers_to": None if response else page("WARC-Refers-To"),
               "url": fields.get("WARC-Target-URI"), "payload": data[payload:end]}
        at = end + 4


class Bundle:
    """A bundle's frames, found by its seek table."""

    def __init__(self, path: str):
        store, own = open_store(path)
        self.source = store.open_input_file(own)
        size = self.source.size()
        frames, _, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = [x[0] for x in struct.iter_unpack("<II", self.source.read_at(8 * frames, size - 9 - 8 * frames))]
        self.spans = list(zip(accumulate(sizes, initial=0), sizes))

    def frame(self, i: int) -> bytes:
        start, size = self.spans[i]
        return zstandard.ZstdDecompressor().decompress(self.source.read_at(size, start))


def fetch(path: str, frame: int, offset: int) -> dict:
    """One record by its place in the index; only its frame is unpacked."""
    return next(parse(Bundle(path).frame(frame)[offset:]))


def write_bundles(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one bundle for each task; returns the index (``page_id``, ``path``, ``frame``, ``offset``)."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload")).withColumn("digest", F.sha1("payload"))
    long = F.length("payload") >= REVISIT_BYTES
    copied = rows.where(long).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(long & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    decided = rows.join(copied, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))
    kind = decided.schema["page_id"].dataType.simpleString()

    def write(batches):
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        packer, sizes, places = zstandard.ZstdCompressor(level=3), [], []
        with written(path) as out:
            frame, length = [], 0

            def close():
                packed = packer.compress(b"".join(frame))
                out.write(packed)
                sizes.append((len(packed), length))

            for batch in batches:
                for row in batch.to_pylist():
                    data = record(*(row[k] for k in ("page_id", "url", "payload", "digest", "refers_to")))
                    places.append((row["page_id"], path, len(sizes), length))
                    frame.append(data)
                    length += len(data)
                    if length >= FRAME_BYTES:
                        close()
                        frame, length = [], 0
            if frame:
                close()
            table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
            out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        if places:
            ids, paths, frames, offsets = zip(*places, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, type=id_type), pa.array(paths), pa.array(frames, pa.int64()), pa.array(offsets, pa.int64())],
                                             ["page_id", "path", "frame", "offset"])

    id_type = pa.string() if kind == "string" else pa.int64()
    return checkpoint(decided.mapInArrow(write, f"page_id {kind}, path string, frame bigint, offset bigint"))


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles in ``index``, read frame by frame; a task opens each of its bundles once."""

    def read(batches):
        opened, bundle = None, None
        for batch in batches:
            for path, frame in zip(*(batch.column(c).to_pylist() for c in ("path", "frame")), strict=True):
                if path != opened:
                    opened, bundle = path, Bundle(path)
                rows = [{k: v for k, v in r.items() if k != "payload"} for r in parse(bundle.frame(frame))]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text = pa.string()
    schema = pa.schema([("page_id", text), ("payload_bytes", pa.int64()), ("payload_digest", text), ("record_type", text), ("refers_to", text), ("url", text)])
    frames = index.select("path", "frame").distinct().sortWithinPartitions("path", "frame")
    return frames.mapInArrow(read, "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, url string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the bundles."""
    index = write_bundles(documents(spark, data_dir, "pages"), scratch_folder(spark, "warc"))
    return read_bundles(index).select(F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
