"""Documents whose sets of word shingles are similar, by an exact join of parity sketches.

Two sets of sizes a and b with a Jaccard similarity of at least 3/4 differ in at most (a + b) / 7
shingles. For each band of sizes, shingles are dealt to many more sketch words than that, and each word is
the XOR of its shingles' hashes. Words that hold no differing shingle are equal, so the number of
different words is at most the number of different shingles, and similar sets share enough words that
the first ``d + 1`` of each, in one order for all documents, must have one in common (pigeonhole).
Documents with such a word in common are candidates.

Equal sets are one class from the start. Of the others, only enough pairs are compared to know the
connected documents. Within each group of candidates, a second sketch with a bit flipped by each shingle
rules out pairs whose Hamming distance is above the allowed difference; the nearest remaining pairs
that would join two components are verified on their full sets. This repeats with more pairs until no pair across
components is left that hasn't been compared, so no link that matters is missed.

Odd input: null and word-free texts have an empty set and stay alone; shorter texts than a shingle are one
shingle of all their words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import NON_SPACE, blocks, documents, mix, small_side, text_bytes, words
from strata.llm.components import connected_components
from strata.session import checkpoint

SHINGLE = 5
SHARD_KEYS = 1_000_000
SPREAD = 8
GROUP = 1024
COMPARED_WORDS = 1 << 20
_BANDS = [1]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(max(_BANDS[-1] + 1, math.ceil(_BANDS[-1] * 4 / 3)))
BANDS = np.array(_BANDS, dtype=np.int64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(block, size: int = SHINGLE):
    """Each row's distinct shingle hashes, sorted."""
    spans = words(block, NON_SPACE)
    hashes = spans.hashes
    joined = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        joined = mix(joined * _STEP + hashes[k:k + len(joined)])
    for a, b in zip(spans.first[:-1].tolist(), spans.first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(joined[a:b - size + 1])
        else:
            whole = np.array([b - a] if b > a else [], dtype=np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * _STEP + h)
            yield whole


def set_id(values: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([mix(values ^ _STEP).sum(dtype=np.uint64) + np.uint64(len(values))]))[0].astype(np.int64))


def parity_sketch(values: np.ndarray) -> bytes:
    """A bit sketch in which each shingle flips one bit, with about two bits for each shingle."""
    size = 1 << max(6, int(2 * len(values) - 1).bit_length())
    flips = np.bincount((values & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def sketch_keys(values: np.ndarray) -> np.ndarray:
    """Keys of which similar sets have at least one in common."""
    own = int(np.searchsorted(BANDS, len(values), side="right")) - 1
    keys = []
    for band in {max(0, own - 1), own}:
        most = int(BANDS[band + 1] - 1) // 3  # differences of a pair whose smaller set lies in this band
        parts = np.uint64(3 * (most + 1))
        part = (values >> np.uint64(32)) * parts >> np.uint64(32)  # sorted, as the values are
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sketch = np.bitwise_xor.reduceat(mix(values), starts)
        salt = mix(np.array([band + 1], dtype=np.uint64))
        key = mix(sketch + salt)
        if len(key) <= most:  # too few words in use: the words in common might be the unused ones
            keys += [key, mix(mix(values) - salt)]
        else:
            single = np.diff(np.append(starts, len(values))) == 1
            rank = key >> np.uint64(1) | single.astype(np.uint64) << np.uint64(63)  # words of several shingles are rarer
            keys.append(key[np.argpartition(rank, most)[:most + 1]])
    return np.concatenate(keys)


def describe_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null for an empty set) and parity ``sketch`` of every document."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def describe(batches):
        for block in blocks(batches):
            found = [(len(s), set_id(s) if len(s) else None, parity_sketch(s)) for s in shingle_sets(block)]
            sizes, ids, sketches = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([block.rows.column(doc_id), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                                             ["doc_id", "n_shingles", "set_id", "sketch"])

    return text_bytes(docs, doc_id, text=text).mapInArrow(describe, f"doc_id {kind}, n_shingles bigint, set_id bigint, sketch binary")


def candidate_groups(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``members``: set ids that have a key in common, in rows of at most ``GROUP`` with their group ``g``.

    Keys with the same members are one group.
    """

    def emit(batches):
        seen: set[int] = set()
        keys, ids, total = [], [], 0

        def flush():
            key = np.concatenate(keys)
            own = np.repeat(np.arange(len(ids), dtype=np.uint32), [len(k) for k in keys])
            names = np.array(ids, dtype=np.int64)
            shard = (key >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            low, own = key[order].astype(np.uint32), own[order]
            used = np.flatnonzero(np.diff(edges))
            owners = [np.unique(own[edges[i]:edges[i + 1]], return_inverse=True) for i in used]
            return pa.RecordBatch.from_pydict({"shard": used.astype(np.int64), "keys": [low[edges[i]:edges[i + 1]].tobytes() for i in used],
                                               "owners": [at.astype(np.uint32).tobytes() for _, at in owners], "ids": [names[some].tobytes() for some, _ in owners]})

        for block in blocks(batches):
            for values in shingle_sets(block):
                if len(values) and (own := set_id(values)) not in seen:
                    seen.add(own)
                    keys.append(sketch_keys(values))
                    ids.append(own)
                    total += len(keys[-1])
            if total >= SHARD_KEYS:
                yield flush()
                keys, ids, total = [], [], 0
        if total:
            yield flush()

    def meet(keys, ids):
        key, own = np.frombuffer(b"".join(keys), np.uint32), np.concatenate(ids)
        order = np.lexsort((own, key))
        key, own = key[order], own[order]
        fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])])
        key, own = key[fresh], own[fresh]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ends = np.append(starts[1:], len(key))
        several = ends - starts > 1
        groups = {}
        for a, b in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
            groups.setdefault(set_id(own[a:b].view(np.uint64)), own[a:b])
        rows = [(g, some[i:i + GROUP]) for g, some in groups.items() for i in range(0, len(some), GROUP)]
        return pa.RecordBatch.from_pydict({"g": pa.array([g for g, _ in rows], pa.int64()), "members": pa.array([some for _, some in rows], pa.list_(pa.int64()))})

    def gather(batches):
        shard, keys, ids = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and keys:
                    yield meet(keys, ids)
                    keys, ids = [], []
                shard = row["shard"]
                keys.append(row["keys"])
                ids.append(np.frombuffer(row["ids"], np.int64)[np.frombuffer(row["owners"], np.uint32)])
        if keys:
            yield meet(keys, ids)

    blobs = text_bytes(docs, text=text).mapInArrow(emit, "shard bigint, keys binary, owners binary, ids binary")
    return blobs.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(gather, "g bigint, members array<bigint>").distinct()


def load_sets(docs: DataFrame, sets: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``set_id`` and the sorted ``shingles`` of the listed sets, made again from one text of each."""

    def load(batches):
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.rows.column("set_id"), pa.array([x.tobytes() for x in shingle_sets(block)], pa.binary())], ["set_id", "shingles"])

    wanted = checkpoint(sets.select(F.col("doc_id").alias("_doc"), "set_id"))
    rows = text_bytes(docs.join(small_side(wanted), docs[doc_id] == F.col("_doc")), "set_id", text=text)
    return rows.mapInArrow(load, "set_id bigint, shingles binary").dropDuplicates(["set_id"])


def verify(shingles: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``: set ids) and whether their sets are ``similar``.

    Each second member travels to its first one, which is copied to ``SPREAD`` places so that a member of
    many pairs isn't one task's work.
    """
    placed = pairs.withColumn("spot", F.pmod("b", F.lit(SPREAD)).cast("int"))
    seconds = placed.join(shingles, placed.b == shingles.set_id).select("a", "spot", F.lit(1).alias("role"), "b", "shingles")
    firsts = placed.select("a", "spot").distinct().join(shingles, F.col("a") == shingles.set_id).select("a", "spot", F.lit(0).alias("role"), F.col("a").alias("b"), "shingles")

    def compare(batches):
        first = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                values = np.frombuffer(row["shingles"], np.uint64)
                if row["role"] == 0:
                    first = values
                    continue
                at = np.minimum(np.searchsorted(first, values), len(first) - 1)
                both = int((first[at] == values).sum())
                found.append((row["a"], row["b"], 100 * both >= 75 * (len(first) + len(values) - both)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["a", "b", "similar"])

    sent = firsts.unionByName(seconds).repartition("a", "spot").sortWithinPartitions("a", "spot", "role")
    return sent.mapInArrow(compare, "a bigint, b bigint, similar boolean")


class Group:
    """Candidates of one group with their sketches, folded to the shortest one's length, which keeps the bound."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, components: np.ndarray, sketches: np.ndarray, ends: np.ndarray, failed: list):
        self.ids, self.sizes, self.components, self.failed = ids, sizes, components, failed
        lengths = np.diff(ends)
        width = int(lengths.min())
        if (lengths == width).all():
            self.bits = sketches[ends[0]:ends[-1]].reshape(-1, width)
        else:
            self.bits = np.array([np.bitwise_xor.reduce(sketches[a:b].reshape(-1, width), axis=0) for a, b in zip(ends[:-1], ends[1:], strict=True)])

    def excess(self, rows: np.ndarray) -> np.ndarray:
        """For each of ``rows``, every member's Hamming distance less the allowed difference; infinite for pairs that needn't be compared."""
        score = np.full((len(rows), len(self.ids)), np.inf, dtype=np.float32)
        step = max(1, COMPARED_WORDS // self.bits.size)
        for i in range(0, len(rows), step):
            some = rows[i:i + step]
            sizes = self.sizes[some, None]
            smaller, larger = np.minimum(self.sizes, sizes), np.maximum(self.sizes, sizes)
            distance = np.bitwise_count(self.bits[some, None] ^ self.bits).sum(axis=2, dtype=np.int64)
            near = (7 * distance <= smaller + larger) & (4 * smaller >= 3 * larger) & (self.components != self.components[some, None])
            score[i:i + step][near] = (distance - (smaller + larger) / 7)[near]
        for i, v in enumerate(rows.tolist()):
            if self.failed[v]:
                score[i, np.isin(self.ids, self.failed[v])] = np.inf
        return score

    def pair(self, v: int, w: int) -> tuple[int, int]:
        return tuple(sorted((int(self.ids[v]), int(self.ids[w]))))

    def tree(self) -> set[tuple[int, int]]:
        """Nearest pairs that join everything which can be joined, without circles."""
        score = self.excess(np.arange(len(self.ids)))
        left = np.isfinite(score).any(axis=1)
        best, parent = np.full(len(left), np.inf), np.zeros(len(left), dtype=np.int64)
        pairs = set()
        for _ in range(int(left.sum())):
            v = int(np.where(left, best, np.inf).argmin())
            v = v if left[v] else int(left.argmax())
            if best[v] < np.inf:
                pairs.add(self.pair(parent[v], v))
            left[v] = False
            nearer = score[v] < best
            best[nearer], parent[nearer] = score[v][nearer], v
        return pairs

    def across(self, reach: int) -> set[tuple[int, int]]:
        """For each member outside the main component, its ``reach`` nearest ones in other components."""
        names, counts = np.unique(self.components, return_counts=True)
        others = np.flatnonzero(self.components != names[counts.argmax()])
        score = self.excess(others)
        pairs = set()
        for i in np.flatnonzero(np.isfinite(score).any(axis=1)).tolist():
            pairs.update(self.pair(others[i], w) for w in np.argsort(score[i])[:reach].tolist() if score[i, w] < np.inf)
        return pairs


def candidate_rows(batch: pa.RecordBatch):
    """``g`` and the ``Group`` of each row of a batch."""
    lists = batch.column("rows")
    edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).tolist()
    ids, sizes, sketches, components, failed = lists.flatten().flatten()
    ids, sizes, components = (x.to_numpy(zero_copy_only=False) for x in (ids, sizes, components))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(sketches).to_numpy())]) // 8
    bits = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
    failed = failed.to_pylist() if failed.null_count < len(failed) else [None] * len(failed)
    for g, a, b in zip(batch.column("g").to_pylist(), edges[:-1], edges[1:], strict=True):
        yield g, Group(ids[a:b], sizes[a:b], components[a:b], bits, ends[a:b + 1], failed[a:b])


def propose(members: DataFrame, sets: DataFrame, components: DataFrame, failed: DataFrame | None = None, reach: int = 0) -> DataFrame:
    """Pairs to verify next and their group ``g``: across components, with sketches no further apart than allowed.

    A group is cut into tasks of about ``GROUP`` members and as many others. Members outside its largest component
    meet all members; those inside needn't meet each other. A group without such a pair never gets one later.
    Without ``reach``, nothing is joined yet, and each task only gets one member that all tasks of the group share.
    """
    known = sets.select("set_id", "n_shingles", "sketch")
    if failed is None:
        known = known.withColumn("failed", F.lit(None).cast("array<bigint>"))
    else:
        ends = failed.unionByName(failed.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = known.join(ends.groupBy(F.col("a").alias("set_id")).agg(F.collect_list("b").alias("failed")), "set_id", "left")
    placed = members.join(components, "set_id")
    spans = placed.groupBy("g", "component").agg(F.count("*").alias("n")).groupBy("g").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("several")).where("several > 1")
    parts, rest = F.ceil(F.col("all") / GROUP), F.ceil((F.col("all") - F.col("main.n")) / GROUP)
    outside = F.col("component") != F.col("main.component")
    own = F.pmod(F.xxhash64("set_id"), parts)
    every = F.sequence(F.lit(0).cast("long"), parts - 1)
    if reach:
        other = F.pmod(F.xxhash64("set_id", F.lit(1)), rest)
        met = F.transform(F.sequence(F.lit(0).cast("long"), rest - 1), lambda i: i * parts + own)
        tasks_of = F.when(outside, F.array_union(met, F.transform(every, lambda j: other * parts + j))).otherwise(met)
    else:
        tasks_of = F.when(outside, F.array(own)).otherwise(every)
    # Sketches travel only to groups that lie in several components.
    mixed = placed.join(spans, "g").select("g", F.explode(tasks_of).alias("part"), "set_id", "component").join(known, "set_id")

    def walk(batches):
        for batch in batches:
            pairs = []
            for g, group in candidate_rows(batch):
                pairs += [(g, *pair) for pair in (group.across(reach) if reach else group.tree())]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], ["g", "a", "b"])

    # The work lies in comparing, not in bytes, so the tasks are counted out.
    tasks = max(64, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grouped = mixed.repartition(tasks, "g", "part").groupBy("g", "part").agg(F.collect_list(F.struct("set_id", "n_shingles", "sketch", "component", "failed")).alias("rows"))
    return grouped.mapInArrow(walk, "g bigint, a bigint, b bigint")


def merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (``set_id``, ``component``) once those joined by ``links`` (``a``, ``b``: set ids) are one."""
    ends = [components.select(F.col("set_id").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
    joined = links.join(ends[0], "a").join(ends[1], "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    renamed = connected_components(joined).select(F.col("id").alias("component"), F.col("component").alias("merged"))
    return components.join(renamed, "component", "left").select("set_id", F.coalesce("merged", "component").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over similar documents."""
    described = checkpoint(describe_sets(docs, doc_id, text))
    sets = checkpoint(described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    groups = candidate_groups(docs, int(total // SHARD_KEYS) + 8, text)
    members = checkpoint(groups.select("g", F.explode("members").alias("set_id")))
    components = sets.select("set_id", F.col("set_id").alias("component"))
    # Copies meet in many groups. The largest group of each set joins most of them, and only what still spans
    # components is looked at again.
    sizes = members.groupBy("g").agg(F.count("*").alias("size"))
    largest = members.join(sizes, "g").groupBy("set_id").agg(F.max(F.struct("size", "g")).alias("top")).select("top.g").distinct()
    found = checkpoint(propose(members.join(largest, "g", "left_semi"), sets, components))
    shingles = failed = None
    reach = 4
    while reach == 4 or not found.isEmpty():
        pairs = found.select("a", "b").distinct()
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        new = checkpoint(ends if shingles is None else ends.join(shingles, "set_id", "left_anti"))
        if shingles is None or not new.isEmpty():
            loaded = checkpoint(load_sets(docs, sets.join(new, "set_id"), doc_id, text))
            shingles = loaded if shingles is None else shingles.unionByName(loaded)
        verified = checkpoint(verify(shingles, pairs))
        bad = verified.where("NOT similar").select("a", "b")
        failed = bad if failed is None else failed.unionByName(bad)
        links = verified.where("similar")
        if not links.isEmpty():
            components = checkpoint(merge(components, links))
        found = checkpoint(propose(members, sets, components, failed, reach))
        members = members.join(found.select("g").distinct(), "g", "left_semi")
        reach *= 8
    placed = sets.join(components, "set_id")
    first = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(first, "component").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group."""
    others = near_duplicates(docs).where("component_id != doc_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, F.col("doc_id") == F.col("_other"), "left_anti")
