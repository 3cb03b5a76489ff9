"""Remove every byte that lies in a long string which also starts somewhere else in the corpus.

Two equal strings of ``LENGTH`` bytes have the same smallest ``GRAM``-byte hash. Neighbouring strings that share it
form a stretch of text, and only stretches whose hash occurs more than once are compared. Equal stretches are found
by grouping their bytes. Only where different stretches have one hash in common are their single strings compared,
by 64-bit hashes, which spreads a line that many texts share over all tasks. Of equal texts only the first is searched.

Odd input: null and empty texts have no bytes and nothing to remove; other columns of the input aren't read, so their
names are free; repeated document ids aren't supported.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import blocks, documents, prefix_hashes, ragged, small_side, span_hashes
from strata.session import checkpoint

LENGTH, GRAM = 200, 64
SHARD_STRINGS = 3_000_000
BROADCAST_BYTES = 32 << 20


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def smallest_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each string's smallest gram hash, and the hashes of all places that are smallest somewhere."""
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(prefix_hashes(data), at, at + GRAM)
    size = LENGTH - GRAM + 1
    least = _sliding(grams, size, np.minimum)
    edge = np.zeros(size - 1, dtype=np.uint64)
    return least.view(np.int64), grams[grams == _sliding(np.concatenate([edge, least, edge]), size, np.maximum)].view(np.int64)


def _light_side(rows: DataFrame, size: str) -> DataFrame:
    """Materialised rows for a join: broadcast if their ``size`` in bytes adds up to little, else left to the planner."""
    total = rows.agg(F.sum(F.expr(size) + 32)).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_BYTES else rows


def _long_texts(block):
    for i, (a, b) in enumerate(zip(block.starts.tolist(), block.ends.tolist(), strict=True)):
        if b - a >= LENGTH:
            yield i, block.data[a:b]


def shared_stretches(texts: DataFrame) -> DataFrame:
    """``doc``, ``at``, ``bytes``, their digest ``name``, and ``key``: stretches whose smallest hash occurs again.

    ``inside`` says that the hash occurs more than once in the stretch itself.
    """

    def select(batches):
        for block in blocks(batches):
            ids = block.rows.column("doc").to_pylist()
            found = [(ids[i], smallest_grams(data)[1]) for i, data in _long_texts(block)]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *(len(x) for _, x in found)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)]))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), lists], ["doc", "keys"])

    keys = checkpoint(texts.mapInArrow(select, "doc bigint, keys array<bigint>")).select("doc", F.explode("keys").alias("key"))
    common = checkpoint(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    wanted = checkpoint(keys.join(small_side(common), "key").groupBy("doc").agg(F.collect_set("key").alias("keys")))

    def cut(batches):
        for block in blocks(batches):
            ids, wanted_keys = block.rows.column("doc").to_pylist(), block.rows.column("keys")
            out = []
            for i, data in _long_texts(block):
                least, places = smallest_grams(data)
                edges = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
                own = np.flatnonzero(np.isin(least[edges[:-1]], wanted_keys[i].values.to_numpy()))
                names, times = np.unique(places, return_counts=True)
                starts, ends, named = edges[own], edges[own + 1] + LENGTH - 1, least[edges[own]]
                again = times[np.searchsorted(names, named)] > 1
                text = data.tobytes()
                for a, b, key, inside in zip(starts.tolist(), ends.tolist(), named.tolist(), again.tolist(), strict=True):
                    out.append((ids[i], a, key, inside, md5(text[a:b]).digest(), text[a:b]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["doc", "at", "key", "inside", "name", "bytes"])

    found = texts.join(_light_side(wanted, "8 * size(keys)"), "doc")
    return checkpoint(found.mapInArrow(cut, "doc bigint, at bigint, key bigint, inside boolean, name binary, bytes binary"))


def repeated_strings(stretches: DataFrame) -> DataFrame:
    """``id`` and ``starts``: where strings begin in the ``bytes`` of a stretch that also begin elsewhere, in one or more lists."""
    total = stretches.agg(F.sum(F.octet_length("bytes") - LENGTH + 1)).first()[0] or 0
    shards = int(total // SHARD_STRINGS) + 8

    def send(batches):
        for block in blocks(batches):
            counts = block.ends - block.starts - LENGTH + 1
            at = ragged(block.starts, counts)
            name = span_hashes(prefix_hashes(block.data), at, at + LENGTH)
            owner, place = np.repeat(block.rows.column("id").to_numpy(), counts), (at - np.repeat(block.starts, counts)).astype(np.int32)
            shard = (name >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                own = order[edges[k]:edges[k + 1]]
                yield pa.RecordBatch.from_pydict({"shard": [k], "names": [name[own].tobytes()], "owners": [owner[own].tobytes()], "places": [place[own].tobytes()]})

    def meet(parts):
        name, owner, place = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*parts, strict=True), (np.uint64, np.int64, np.int32), strict=True))
        order = np.argsort(name)
        same = name[order][1:] == name[order][:-1]
        own = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        own = own[np.argsort(owner[own], kind="stable")]
        ids, first = np.unique(owner[own], return_index=True)
        return pa.RecordBatch.from_pydict({"id": ids, "starts": pa.array([x.tobytes() for x in np.split(place[own], first[1:])][:len(ids)], pa.binary())})

    def gather(batches):
        shard, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and parts:
                    yield meet(parts)
                    parts = []
                shard = row["shard"]
                parts.append((row["names"], row["owners"], row["places"]))
        if parts:
            yield meet(parts)

    sent = stretches.select("id", F.col("bytes").alias("_text")).mapInArrow(send, "shard bigint, names binary, owners binary, places binary")
    return sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(gather, "id bigint, starts binary")


def _covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Spans that may overlap, as separate ones in order: start, end, start, end, ..."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return np.stack([starts[new], ends[np.append(new[1:], len(starts)) - 1]], axis=1).ravel()


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc`` and ``spans``: the bytes in strings that occur again, as packed 64-bit starts and ends."""
    stretches = shared_stretches(texts)
    groups = stretches.groupBy("key", "name", "bytes").agg(F.count("*").alias("n"), F.max("inside").alias("inside"))
    groups = checkpoint(groups.withColumn("id", F.monotonically_increasing_id()))
    several = checkpoint(groups.groupBy("key").agg(F.count("*").alias("texts"), F.min("n").alias("least")).where("texts > 1 AND least = 1").select("key", F.lit(True).alias("several")))
    compared = groups.join(small_side(several), "key", "left").where("several OR (inside AND n = 1)")
    strings = repeated_strings(compared).groupBy("id").agg(F.collect_list("starts").alias("starts"))
    known = groups.select("id", "name", "n").join(strings, "id", "left").where("n > 1 OR starts IS NOT NULL")
    known = known.select("name", F.when(F.col("n") == 1, F.col("starts")).alias("starts"))
    found = stretches.select("doc", "at", F.octet_length("bytes").alias("size"), "name").join(known, "name")

    def join_up(batches):
        for batch in batches:
            out = []
            for parts in batch.column("parts").to_pylist():
                begins, ends = [], []
                for part in parts:
                    at = np.array([0]) if part["starts"] is None else np.frombuffer(b"".join(part["starts"]), np.int32).astype(np.int64)
                    begins.append(part["at"] + at)
                    ends.append(part["at"] + at + (part["size"] if part["starts"] is None else LENGTH))
                out.append(_covered(np.concatenate(begins), np.concatenate(ends)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(out, pa.binary())], ["doc", "spans"])

    return checkpoint(found.groupBy("doc").agg(F.collect_list(F.struct("at", "size", "starts")).alias("parts")).mapInArrow(join_up, "doc bigint, spans binary"))


def whole_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text occurs again; ``later`` is false for the first of them, which stands for all."""
    named = checkpoint(texts.where(F.octet_length("_text") >= LENGTH).select("doc", F.unhex(F.sha1("_text")).alias("name")))
    groups = named.groupBy("name").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    return checkpoint(named.join(groups, "name").select("doc", (F.col("doc") != F.col("first")).alias("later")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its bytes, the removed ones and their runs, and the ``kept`` bytes."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))
    copies = whole_copies(texts)
    spans = repeated_spans(texts.join(small_side(copies.where("later")), "doc", "left_anti"))

    def cut(batches):
        for block in blocks(batches):
            out = []
            for data, packed, copied in zip(block.texts(), block.rows.column("spans").to_pylist(), block.rows.column("later").to_pylist(), strict=True):
                gone = np.frombuffer(packed or b"", np.int64).reshape(-1, 2).tolist() if copied is None else [[0, len(data)]]
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(data), len(data) - len(kept), len(gone), kept))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc"), *(pa.array(x) for x in zip(*out, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    known = texts.join(_light_side(spans, "octet_length(spans)"), "doc", "left").join(small_side(copies), "doc", "left")
    out = known.select("doc", "spans", "later", "_text").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeated passages are removed."""
    found = remove_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
