"""Pack documents into fixed-length training sequences by cutting-stock column generation.

Documents are tokenised, ended with an id and cut into pieces: full sequences, a rest whose length is
a multiple of ``GRAIN``, and the ids after it, so that few different lengths occur. Only the histogram
of lengths reaches the driver.
There a linear program chooses how often to use each pattern, a set of lengths that fits into one
sequence. Patterns are generated as needed: a knapsack over the program's prices finds the pattern
that improves it most. Whole uses of a pattern are kept; the few pieces that rounding leaves over
(at most one sequence for each length) are placed by best fit. Where even the best patterns leave much room,
their pieces are laid end to end and cut where a sequence ends. Pieces of each length are ranked, and
ranges of ranks are dealt to the patterns' places, so no task needs all pieces of a length.

Odd input: a null or empty text is the end id alone; repeated ids are packed like other documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.blocks import blocks, documents, small_side, text_bytes
from strata.llm.tokens import Encoder, ids_crc32, tokenizer_file
from strata.session import checkpoint

CAPACITY = 1024
GRAIN = 16
GAP = 0.001
MOST_PADDING = 0.02


def cuts(total: int, capacity: int, grain: int = GRAIN) -> list[int]:
    """Where the pieces of ``total`` ids begin, and ``total``."""
    rest = total - total % capacity
    return sorted({*range(0, rest, capacity), rest, total - total % grain, total})


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids; ``part`` and ``place`` number the pieces of a length within a task."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches):
        encode = Encoder.of(content.value)
        part, used = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], dtype=encode.dtype).tobytes()
        width = encode.dtype.itemsize
        for block in blocks(batches):
            owners, rows = [], []
            for i, data in enumerate(block.texts()):
                ids = encode(data.decode(errors="replace")) + end
                total = len(ids) // width
                for a, b in pairwise(cuts(total, capacity)):
                    owners.append(i)
                    rows.append((a, b - a, total, ids[a * width:b * width], part, used[b - a]))
                    used[b - a] += 1
            columns = [block.rows.column(doc_id).take(pa.array(owners)), *(pa.array(x) for x in zip(*rows, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids", "part", "place"])

    return text_bytes(docs, doc_id, text=text).mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, part bigint, place bigint")


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value for every capacity, and the item added last to reach it (-1: none)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(int(sizes[0]), capacity + 1):
        k = np.searchsorted(sizes, c, side="right")
        values = best[c - sizes[:k]] + prices[:k]
        i = int(values.argmax())
        best[c], last[c] = (values[i], i) if values[i] > best[c - 1] else (best[c - 1], -1)
    return best, last


def choose_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the cutting-stock program and how often to use each, by column generation.

    Stops when no pattern improves the program, or at ``gap`` above a lower bound of its optimum.
    """
    n = len(sizes)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    uses, prices = inverse @ demand, inverse.sum(axis=0)
    bound = float(sizes @ demand) / capacity
    improved = True
    while improved and uses.sum() > (1 + gap) * bound:
        improved = False
        best, last = _knapsack(sizes, prices, capacity)
        bound = max(bound, uses.sum() / max(1.0, best[-1]))
        ends = prices + best[capacity - sizes]
        for i in np.argsort(-ends)[:64]:
            if ends[i] <= 1 + 1e-7:
                break
            pattern, c = np.zeros(n), int(capacity - sizes[i])
            pattern[i] = 1
            while c > 0:
                if last[c] < 0:
                    c -= 1
                else:
                    pattern[last[c]] += 1
                    c -= int(sizes[last[c]])
            if prices @ pattern <= 1 + 1e-7:
                continue  # an earlier pattern of this round has changed the prices
            change = inverse @ pattern
            ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
            out = int(ratios.argmin())
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            columns[:, out] = pattern
            uses = np.maximum(uses - ratios[out] * change, 0)
            uses[out] = ratios[out]
            prices = inverse.sum(axis=0)
            improved = True
    return columns.astype(np.int64), uses


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, position, step): where pieces go by rank within their length.

    The first piece lies at ``position`` of all sequences in a row, each further one ``step`` ids after the one before.
    """
    places, sequence = [], 0
    if full := histogram.get(capacity):
        places.append((capacity, 0, full, 0, capacity))
        sequence = full
    sizes = np.array(sorted(x for x in histogram if x != capacity), dtype=np.int64)
    if not len(sizes):
        return places
    left = np.array([histogram[int(x)] for x in sizes], dtype=np.int64)
    done, loose = np.zeros_like(left), np.zeros_like(left)
    columns, uses = choose_patterns(sizes, left, capacity)
    for j in np.argsort(-uses):
        pattern = columns[:, j]
        items = np.flatnonzero(pattern)
        times = min(int(uses[j] + 1e-6), int(((left - done - loose)[items] // pattern[items]).min()))
        if times <= 0:
            continue
        if pattern @ sizes < (1 - MOST_PADDING) * capacity:
            loose += times * pattern
            continue
        offset = 0
        for i in items:
            for _ in range(pattern[i]):
                places.append((int(sizes[i]), int(done[i]), int(done[i]) + times, sequence * capacity + offset, capacity))
                done[i] += times
                offset += int(sizes[i])
        sequence += times
    position = sequence * capacity
    for i in np.flatnonzero(loose):
        size, many = int(sizes[i]), int(loose[i])
        places.append((size, int(done[i]), int(done[i]) + many, position, size))
        done[i] += many
        position += many * size
    sequence = -(-position // capacity)
    free: list[tuple[int, int]] = []  # room left and sequence
    for i in range(len(sizes) - 1, -1, -1):
        size = int(sizes[i])
        for rank in range(int(done[i]), int(left[i])):
            at = bisect_left(free, (size, -1))
            room, own = free.pop(at) if at < len(free) else (capacity, sequence)
            sequence += own == sequence
            places.append((size, rank, rank + 1, own * capacity + capacity - room, capacity))
            insort(free, (room - size, own))
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialised pieces with ``length``, ``part`` and ``place``.

    A piece that crosses the end of a sequence becomes two; ``skip`` is what a row leaves out of its piece's beginning.
    """
    spark = pieces.sparkSession
    counts = checkpoint(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most a few thousand ranges, whatever the input: the program has as many patterns as lengths.
    ranges = spark.createDataFrame(plan_sequences(histogram, capacity), "length long, _from long, _to long, _position long, _step long")
    rank = F.col("place") + F.col("_before")
    placed = (pieces.join(small_side(earlier), ["length", "part"]).withColumn("_rank", rank)
              .join(F.broadcast(ranges), "length").where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
              .withColumn("_position", F.col("_position") + (F.col("_rank") - F.col("_from")) * F.col("_step")))
    room = capacity - F.col("_position") % capacity
    skips = F.when(F.col("length") > room, F.array(F.lit(0).cast("long"), room)).otherwise(F.array(F.lit(0).cast("long")))
    position = F.col("_position") + F.col("skip")
    return (placed.withColumn("skip", F.explode(skips))
            .withColumn("length", F.when(F.col("skip") > 0, F.col("length") - F.col("skip")).otherwise(F.least("length", room)))
            .withColumns({"start": F.col("start") + F.col("skip"), "sequence_id": F.floor(position / capacity), "offset": position % capacity})
            .drop("_before", "_rank", "_from", "_to", "_position", "_step", "part", "place"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of ``docs`` with its sequence, offset and the checksum of its ids."""
    content = tokenizer or tokenizer_file("byte_bpe_50k.json")
    pieces = checkpoint(cut_documents(docs, content))
    kind = Encoder.of(content).dtype
    own = F.substring("ids", F.col("skip").cast("int") * kind.itemsize + 1, F.col("length").cast("int") * kind.itemsize)
    packed = pack(pieces).withColumn("ids_crc32", ids_crc32(own, kind.str))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a corpus, packed."""
    return pack_documents(documents(spark, data_dir))
