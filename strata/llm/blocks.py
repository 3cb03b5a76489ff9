"""Whole texts as bytes inside tasks: bounded blocks, word boundaries and 64-bit word hashes.

Operators read texts with ``mapInArrow``. A record batch can hold many long texts, so it is cut
into blocks of about ``BLOCK_BYTES``; a single longer text is a block of its own. Word splitting
and hashing are array operations over the block's bytes and never join two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table, ship_package

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes of a word once A-Z is lower-cased: digits, a-z and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

# Bytes of a word between ASCII white space (space, tab to carriage return).
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table whose rows are handled by Python tasks of this package."""
    ship_package(spark)
    return read_table(spark, data_dir, name)


def text_bytes(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``text`` as UTF-8 bytes named ``_text``; a null text is empty."""
    return docs.select(*keep, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))


def small_side(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Materialised narrow rows for a join: broadcast if there are at most ``most``, else left to the planner."""
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


@dataclass
class Block:
    """Consecutive rows of a record batch with the bytes of their texts."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def texts(self) -> list[bytes]:
        return self.rows.column("_text").to_pylist()


def blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[Block]:
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index("_text"))
        wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        at = np.frombuffer(column.buffers()[1], dtype=wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
            last = min(last, batch.num_rows)
            base = at[first]
            yield Block(batch.slice(first, last - first), data[base:at[last]], at[first:last] - base, at[first + 1:last + 1] - base)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


def _power_table(step: int, size: int) -> np.ndarray:
    table = _powers.get(step)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), np.uint64(step))
        table[0] = 1
        table = _powers[step] = np.multiply.accumulate(table)
    return table[:size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_STEP, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal bytes give equal hashes in every block."""
    inverse = _power_table(_STEP_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block in order: byte spans, hashes, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than rows

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(block: Block, kind: np.ndarray = ALPHANUMERIC) -> Words:
    """Words of each text after lower-casing A-Z; ``kind`` says which bytes belong to words."""
    data = _LOWER[block.data]
    inside = kind[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[block.starts] = edge[block.ends] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    return Words(starts, ends, hashes, np.append(np.searchsorted(starts, block.starts), len(starts)))


def hash_word(word: str) -> int:
    """The hash that ``words`` gives to ``word``."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(span_hashes(prefix_hashes(_LOWER[data]), np.array([0]), np.array([len(data)]))[0])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
