"""Token ids in binary files with Elias-Fano encoded document boundaries.

A file holds one range of document ids in ascending order::

    ids         every document's ids, one after another, 2 or 4 bytes each, little-endian
    boundaries  Elias-Fano sequence: where each document ends
    documents   Elias-Fano sequence: document ids less the first one
    footer      width, first document id, and the lengths of the three parts

An Elias-Fano sequence keeps the low bits of each number as they are and the high parts in unary, about
2 + log2(largest / count) bits a number. Positions of every ``SAMPLE``-th number in the unary part let
``select`` read one number without decoding those before it.

Odd input: a null or empty text is the end id alone; rows without an id can't be looked up and are left
out; rows with the same id are kept side by side.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.blocks import blocks, documents, text_bytes
from strata.llm.files import open_store, scratch_folder, written
from strata.llm.tokens import Encoder, tokenizer_file
from strata.session import checkpoint

SAMPLE = 256
_HEAD = "<QQB"
_FOOTER = "<Bq3Q"


class EliasFano:
    """Non-decreasing numbers from 0."""

    def __init__(self, count: int, high_bytes: int, low_bits: int, data: bytes):
        self.count, self.low_bits = count, low_bits
        samples = -(-count // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", samples)
        self.high = np.frombuffer(data, np.uint8, high_bytes, samples * 4)
        self.low = np.frombuffer(data, np.uint8, offset=samples * 4 + high_bytes)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        low = np.packbits((values[:, None] >> np.arange(low_bits)).astype(np.uint8) & 1, bitorder="little")
        return struct.pack(_HEAD, n, len(high), low_bits) + ones[::SAMPLE].astype("<u4").tobytes() + high.tobytes() + low.tobytes()

    @classmethod
    def decode(cls, data: bytes) -> EliasFano:
        return cls(*struct.unpack_from(_HEAD, data), data[struct.calcsize(_HEAD):])

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, dtype=np.int64)
        a, b = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[a // 8:-(-b // 8)], bitorder="little")[a % 8:a % 8 + b - a]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number."""
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        size = 64
        while True:
            bits = np.unpackbits(self.high[byte:byte + size], bitorder="little")
            bits[:at % 8] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > left:
                return (byte * 8 + int(ones[left]) - i << self.low_bits) + int(self._low(i, 1)[0])
            size *= 2

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.count) << self.low_bits) + self._low(0, self.count)


class TokenFile:
    """One file: its document ids, and the token ids of each document."""

    def __init__(self, path: str):
        store, own = open_store(path)
        self.source = store.open_input_file(own)
        footer = struct.calcsize(_FOOTER)
        self.width, self.base, ids, ends, docs = struct.unpack(_FOOTER, self.source.read_at(footer, self.source.size() - footer))
        self.ends = EliasFano.decode(self.source.read_at(ends, ids))
        self.docs = EliasFano.decode(self.source.read_at(docs, ids + ends))

    def read(self, start: int, end: int) -> np.ndarray:
        """Token ids from ``start`` to ``end`` of the file."""
        return np.frombuffer(self.source.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document."""
        return self.read(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the files and list them: ``path``, ``first_id``, ``n_tokens``. Ranges of ids don't overlap."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches):
        encode = Encoder.of(content.value)
        end = np.array([end_id], dtype=encode.dtype).tobytes()
        path = f"{folder}/tokens-{TaskContext.get().partitionId():06d}.bin"
        lengths, ids = [], []
        with written(path) as out:
            for block in blocks(batches):
                for data in block.texts():
                    tokens = encode(data.decode(errors="replace")) + end
                    out.write(tokens)
                    lengths.append(len(tokens) // encode.dtype.itemsize)
                ids.append(block.rows.column("doc").to_numpy())
            numbers = np.concatenate([np.zeros(0, dtype=np.int64), *ids])
            base, total = int(numbers[0]) if len(numbers) else 0, sum(lengths)
            parts = [EliasFano.encode(np.cumsum(lengths, dtype=np.int64)), EliasFano.encode(numbers - base)]
            out.write(b"".join(parts))
            out.write(struct.pack(_FOOTER, encode.dtype.itemsize, base, total * encode.dtype.itemsize, *map(len, parts)))
        if lengths:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [base], "n_tokens": [total]})

    rows = text_bytes(docs.where(F.col(doc_id).isNotNull()).withColumn("doc", F.col(doc_id).cast("long")), "doc", text=text)
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc")
    return checkpoint(ordered.mapInArrow(write, "path string, first_id bigint, n_tokens bigint"))


def read_token_files(files: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Every document of the listed files: ``start`` counts the ids of all documents before it."""
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends, docs = file.ends.all(), file.docs.all() + file.base
                starts = np.concatenate([[0], ends[:-1]])
                first = 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + block, side="right")))
                    data = file.read(int(starts[first]), int(ends[last - 1])).astype("<u4")
                    at = starts[first]
                    sums = [zlib.crc32(data[a:b]) for a, b in zip((starts[first:last] - at).tolist(), (ends[first:last] - at).tolist(), strict=True)]
                    yield pa.RecordBatch.from_pydict({"doc_id": docs[first:last], "start": starts[first:last] + row["before"],
                                                      "n_tokens": (ends - starts)[first:last], "ids_crc32": sums})
                    first = last

    tasks = max(1, files.rdd.getNumPartitions())
    return placed.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a corpus into token files and read every document back from them."""
    files = write_token_files(documents(spark, data_dir), scratch_folder(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(files)
