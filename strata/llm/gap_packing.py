"""Pack documents into fixed-length training sequences by the sum of squares of open gaps.

Every document is tokenised and ended with an id. Only documents longer than a sequence are cut, into
full sequences and a rest. Rests and whole documents are then placed, longest first: of the open
sequences with room, a document goes where the squared numbers of open sequences per gap sum to the
least afterwards, which keeps gaps of many sizes at hand for what is still to come. A sequence is opened
only when no open one has room.

The rule looks at lengths and gaps alone, so the histogram of lengths is all that reaches the driver.
Each step places one ``STEPS``-th of the pieces of a length that are still left, at least one; the plan says which ranks
of a length go to which sequences, and tasks look their pieces up in it.

Odd input: a null or empty text is the end id alone; repeated ids are packed like other documents, and a
null id stays null. An empty table gives no pieces. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.blocks import blocks, documents, small_side, text_bytes
from strata.llm.tokens import Encoder, ids_crc32, tokenizer_file
from strata.session import checkpoint

CAPACITY = 2048
STEPS = 64


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids; ``part`` and ``place`` number the pieces of a length within a task."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()

    def tokenise(batches):
        encode = Encoder.of(content.value)
        part, used = TaskContext.get().partitionId(), [0] * (capacity + 1)
        end, width = np.array([end_id], dtype=encode.dtype).tobytes(), encode.dtype.itemsize
        for block in blocks(batches):
            owners, rows = [], []
            for i, data in enumerate(block.texts()):
                ids = encode(data.decode(errors="replace")) + end
                total = len(ids) // width
                for piece, start in enumerate(range(0, total, capacity)):
                    length = min(capacity, total - start)
                    owners.append(i)
                    rows.append((piece, start, length, ids[start * width:(start + length) * width], part, used[length]))
                    used[length] += 1
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            columns = [block.rows.column(0).take(pa.array(owners)), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return text_bytes(docs, doc_id, text=text).mapInArrow(
        tokenise, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, part bigint, place bigint")


def place_lengths(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: ranks from the first on go to consecutive sequences.

    ``histogram`` counts the pieces of each length. A row holds until the next one of its length.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap
    holders: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # their numbers, as (first, count)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            group = -(-left // steps)
            open_, after = counts[length:], counts[:capacity + 1 - length]
            change = np.where(open_ > 0, 2 * (after - open_) + 2, np.iinfo(np.int64).max)
            if open_[0]:  # a sequence that gets full is no longer counted
                change[0] = 1 - 2 * open_[0]
            gap = length + int(change.argmin())
            if counts[gap]:
                first, n = holders[gap].pop()
                taken = min(n, left, group)
                if taken < n:
                    holders[gap].append((first + taken, n - taken))
                counts[gap] -= taken
            else:  # nothing has room: open as many as cannot share a sequence with their equals
                gap, first = capacity, sequences
                taken = min(left, group) if 2 * length <= capacity else left
                sequences += taken
            plan.append((length, rank, first, capacity - gap))
            if gap > length:
                holders[gap - length].append((first, taken))
                counts[gap - length] += taken
            rank, left = rank + taken, left - taken
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialised pieces with ``length``, ``part`` and ``place``."""
    counts = checkpoint(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    plan = place_lengths({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows, span = shared.value, 1 << 50
        at = np.searchsorted(rows[:, 0] * span + rows[:, 1], length.to_numpy() * span + rank.to_numpy(), side="right") - 1
        _, start, sequence, offset = rows[at].T
        return pd.DataFrame({"sequence_id": sequence + rank.to_numpy() - start, "offset": offset})

    ranked = pieces.join(small_side(earlier), ["length", "part"])
    return ranked.withColumn("_at", look_up("length", F.col("place") + F.col("_before"))).select(
        *(c for c in pieces.columns if c not in ("part", "place")), "_at.sequence_id", "_at.offset")


def pack_whole_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of ``docs`` with its token ids (``ids``, little-endian), sequence and offset."""
    return place_pieces(checkpoint(tokenised_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id, capacity)), capacity)


def packed_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a corpus in sequences of 2,048 ids, with a checksum of each piece's ids."""
    content = tokenizer_file("word_bpe_49k.json")
    packed = pack_whole_documents(documents(spark, data_dir), content)
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids", Encoder.of(content).dtype.str).alias("ids_crc32"), "sequence_id", "offset")
