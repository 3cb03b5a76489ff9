"""Find benchmark passages in training documents with a distributed positional inverted index.

``build_index`` stores, for every block of documents, the positions of each indexed term as one
sorted posting list. ``search`` runs the windows of the benchmark items against every block: it
starts from the block's rarest term of a window, shifts that list to the window's start and
intersects it with the lists of the other terms. All ten at their places make an exact match; all
ten within ``slack`` words of their places, in any order, make a proximity match.

Nothing is shuffled: a block is indexed and searched where it lies. Items are sent to the tasks in
parts of at most ``PART_BYTES`` of text, one part after another, so their number is not limited.

Odd input: a null or word-free text has no words and no hits; items without words are skipped; words found
in an item without an id are hit, but such an item can't be listed or counted; repeated items count once; every
document row gives one result row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import Block, blocks, documents, ragged, text_bytes, words
from strata.session import checkpoint, read_table

WINDOW = 10
PART_BYTES = 8 << 20
_SHIFT = np.int64(32)


class Windows:
    """The distinct windows of some items, as rows of term hashes padded with repeats of the first term."""

    def __init__(self, items: pa.RecordBatch, size: int):
        found: dict[tuple[int, ...], set[str]] = {}
        for block in blocks(iter([items])):
            spans, names = words(block), block.rows.column("item").to_pylist()
            for name, a, b in zip(names, spans.first[:-1], spans.first[1:], strict=True):
                terms = spans.hashes[a:b].tolist()
                for i in range(max(1, len(terms) - size + 1) if terms else 0):
                    found.setdefault(tuple(terms[i:i + size]), set()).update(() if name is None else (name,))
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(x) for x in found], dtype=np.int64)
        self.terms = np.array([x + x[:1] * (size - len(x)) for x in found], dtype=np.uint64).reshape(len(found), size)
        self.offsets = np.where(np.arange(size) < self.lengths[:, None], np.arange(size), 0)


def _item_parts(items: DataFrame, item_id: str, text: str) -> Iterator[pa.RecordBatch]:
    rows = text_bytes(items.withColumn("item", F.col(item_id).cast("string")), "item", text=text)
    total = rows.agg(F.sum(F.length("_text"))).first()[0] or 0
    parts = int(total // PART_BYTES) + 1
    for i in range(parts):
        table = rows.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == i).toArrow().combine_chunks()
        yield from table.to_batches()


def _index_block(block: Block, keep: np.ndarray | None) -> tuple:
    spans = words(block)
    terms, positions = spans.hashes, np.arange(len(spans.hashes), dtype=np.int32)
    if keep is not None:
        at = np.minimum(np.searchsorted(keep, terms), max(len(keep) - 1, 0))
        known = keep[at] == terms if len(keep) else np.zeros(len(terms), dtype=bool)
        number, positions = at[known].astype(np.int32), positions[known]
        used = np.bincount(number, minlength=len(keep))
        order = np.argsort(number, kind="stable")
        return spans.first, keep[used > 0], used[used > 0], positions[order]
    order = np.argsort(terms, kind="stable")
    distinct, used = np.unique(terms, return_counts=True)
    return spans.first, distinct, used, positions[order]


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", terms: np.ndarray | None = None) -> DataFrame:
    """One row per block: document ids, where each one's words begin, and the posting lists of ``terms`` (all if None)."""
    keep = None if terms is None else np.unique(terms)
    kind = docs.schema[doc_id].dataType.simpleString()

    def index(batches):
        for block in blocks(batches):
            first, distinct, used, positions = _index_block(block, keep)
            yield pa.RecordBatch.from_pydict({
                "docs": pa.array([block.rows.column("doc").to_pylist()], type=pa.list_(block.rows.schema.field("doc").type)),
                "first": [first.astype(np.int32).tobytes()], "terms": [distinct.tobytes()],
                "used": [used.astype(np.int32).tobytes()], "positions": [positions.tobytes()]})

    rows = text_bytes(docs.withColumn("doc", F.col(doc_id)), "doc", text=text)
    return rows.mapInArrow(index, f"docs array<{kind}>, first binary, terms binary, used binary, positions binary")


def _matches(windows: Windows, first, terms, used, positions, slack: int):
    """Exact (window, start) pairs, and proximity pairs, of one block."""
    none = np.zeros(0, dtype=np.int64)
    if not len(terms) or not len(windows.terms):
        return (none, none), (none, none)
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    possible = np.flatnonzero((terms[at] == windows.terms).all(axis=1))
    at, offsets = at[possible], windows.offsets[possible]
    begin = np.cumsum(used) - used
    rarest = used[at].argmin(axis=1)
    row = np.arange(len(possible))
    lead, many = at[row, rarest], used[at[row, rarest]]
    which = np.repeat(row, many)
    start = positions[ragged(begin[lead], many)].astype(np.int64) - offsets[which, rarest[which]]
    last = np.searchsorted(first, start + offsets[which, rarest[which]], side="right")
    inside = (start >= first[last - 1]) & (start + windows.lengths[possible][which] <= first[last])
    which, start = which[inside], start[inside]
    lists = np.repeat(np.arange(len(terms), dtype=np.int64), used) << _SHIFT | positions
    near_which, near_start = which, start
    for k in np.arange(offsets.shape[1]):
        want = at[which, k].astype(np.int64) << _SHIFT | (start + offsets[which, k])
        there = lists[np.minimum(np.searchsorted(lists, want), len(lists) - 1)] == want
        which, start = which[there], start[there]
        want = at[near_which, k].astype(np.int64) << _SHIFT | np.maximum(near_start + offsets[near_which, k] - slack, 0)
        found = lists[np.minimum(np.searchsorted(lists, want), len(lists) - 1)]
        close = (found >= want) & (found <= want + 2 * slack)
        near_which, near_start = near_which[close], near_start[close]
    return (possible[which], start), (possible[near_which], near_start)


def search(index: DataFrame, parts: list, slack: int = 2) -> DataFrame:
    """Per document: its words, the words inside exact matches, and the items matched exactly or nearly.

    ``parts`` are broadcast ``Windows``.
    """
    kind = index.schema["docs"].dataType.elementType.simpleString()

    def find(batches):
        for batch in batches:
            for row in batch.to_pylist():
                first = np.frombuffer(row["first"], np.int32).astype(np.int64)
                lists = (np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["used"], np.int32), np.frombuffer(row["positions"], np.int32))
                hit = np.zeros(first[-1] + 1, dtype=np.int32)
                items: dict[int, set[str]] = {}
                near: dict[int, set[str]] = {}
                for part in parts:
                    windows = part.value
                    exact, close = _matches(windows, first, *lists, slack)
                    np.add.at(hit, exact[1], 1)
                    np.add.at(hit, exact[1] + windows.lengths[exact[0]], -1)
                    for out, (which, start) in ((items, exact), (near, close)):
                        for w, d in zip(which.tolist(), (np.searchsorted(first, start, side="right") - 1).tolist(), strict=True):
                            out.setdefault(d, set()).update(windows.items[w])
                covered = np.concatenate([[0], np.cumsum(np.cumsum(hit[:-1]) > 0)])
                n = len(row["docs"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["docs"], type=batch.schema.field("docs").type.value_type),
                    "n_words": np.diff(first), "n_hit": (covered[first[1:]] - covered[first[:-1]]).astype(np.int64),
                    "items": pa.array([sorted(items.get(i, ())) for i in range(n)], type=pa.list_(pa.string())),
                    "near_items": pa.array([sorted(near.get(i, ())) for i in range(n)], type=pa.list_(pa.string()))})

    return index.mapInArrow(find, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>, near_items array<string>")


def benchmark_hits(docs: DataFrame, items: DataFrame, item_id: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Index ``docs`` for the terms of ``items`` and search every item in them."""
    context = docs.sparkSession.sparkContext
    parts, terms = [], np.zeros(0, dtype=np.uint64)
    for batch in _item_parts(items, item_id, "text"):
        windows = Windows(batch, window)
        terms = np.union1d(terms, windows.terms)
        parts.append(context.broadcast(windows))
    return search(checkpoint(build_index(docs, terms=terms)), parts)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    hits = benchmark_hits(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                       F.size("near_items").cast("long").alias("n_near_items"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a window of a benchmark item."""
    dirty = benchmark_hits(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("_dirty")).distinct()
    return docs.join(dirty, F.col("doc_id") == F.col("_dirty"), "left_anti")
