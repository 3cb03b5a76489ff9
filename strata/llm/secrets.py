"""Find credentials: by fixed patterns, and by formats inferred from the credentials those find.

Each text is scanned once. Fixed patterns give labelled credentials of three kinds (assigned
values, access keys, hex keys); other long tokens with letters and digits are candidates. For each
kind, a probabilistic automaton is inferred from at most ``EXAMPLES`` distinct labelled values (those
with the smallest hashes, so the choice is repeatable): their prefix tree is built over character
classes, and states whose outgoing frequencies are statistically compatible are merged. A candidate
is a credential when some automaton finds it at least as likely, per character, as the least likely
value that it was inferred from.

Odd input: a null or empty text has no findings. With no labelled credentials nothing is inferred
and only the (then absent) fixed findings remain.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import blocks, documents, text_bytes
from strata.session import checkpoint

KINDS = ("assign", "access", "hex")
INFERRED = "format"
EXAMPLES = 300
ALPHA = 0.05

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
HINT = re.compile(rb"[:=]|[A-Za-z0-9+/_=-]{16,}")


def fixed_findings(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, value) of the fixed patterns, by start and then kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(a, KINDS[k], b, v) for a, k, b, v in sorted(found)]


def candidates(text: str, found: list[tuple[int, str, int, str]]) -> list[tuple[int, str, int, str]]:
    """Other long tokens that mix letters and digits."""
    taken = [(a, b) for a, _, b, _ in found]
    return [(m.start(), INFERRED, m.end(), m[0]) for m in TOKEN.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and all(m.end() <= a or m.start() >= b for a, b in taken)]


_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("value", pa.string())]))
_SPAN_DDL = "array<struct<start: bigint, kind: string, end: bigint, value: string>>"


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``found`` by the fixed patterns, and ``others``, the candidates for inferred formats."""
    kind = docs.schema[doc_id].dataType.simpleString()
    row = lambda x: dict(zip(("start", "kind", "end", "value"), x, strict=True))

    def find(batches):
        for block in blocks(batches):
            found, others = [], []
            for data in block.texts():
                if HINT.search(data):
                    value = data.decode(errors="replace")
                    own = fixed_findings(value)
                    found.append([row(x) for x in own])
                    others.append([row(x) for x in candidates(value, own)])
                else:
                    found.append([])
                    others.append([])
            yield pa.RecordBatch.from_pydict({"doc_id": block.rows.column(doc_id), "found": pa.array(found, type=_SPAN), "others": pa.array(others, type=_SPAN)})

    return text_bytes(docs, doc_id, text=text).mapInArrow(find, f"doc_id {kind}, found {_SPAN_DDL}, others {_SPAN_DDL}")


def symbol(character: str) -> str:
    """Character class: digits, a-f, other lower case, A-F, other upper case; anything else is itself."""
    for name, members in (("0", "0123456789"), ("a", "abcdef"), ("A", "ABCDEF")):
        if character in members:
            return name
    return "z" if character.islower() else "Z" if character.isupper() else character


class Automaton:
    """A deterministic probabilistic automaton inferred by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self.next: list[dict[str, int]] = [{}]
        self.counts: list[Counter] = [Counter()]  # by symbol; "" counts ends
        self.alpha = alpha
        for example in examples:
            state = 0
            for s in map(symbol, example):
                self.counts[state][s] += 1
                if s not in self.next[state]:
                    self.next[state][s] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][s]
            self.counts[state][""] += 1
        self._merge_states()
        self.floor = min(map(self.score, examples), default=math.inf)

    def _merge_states(self) -> None:
        kept, fringe = [0], [(0, s) for s in sorted(self.next[0])]
        while fringe:
            parent, s = fringe.pop(0)
            state = self.next[parent][s]
            if state in kept:
                continue
            target = next((k for k in kept if self._compatible(k, state)), None)
            if target is None:
                kept.append(state)
                fringe += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][s] = target
                self._fold(target, state)
                fringe += [(k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in kept and (k, x) not in fringe]

    def _compatible(self, a: int, b: int) -> bool:
        """Hoeffding's bound on every frequency of both states and of the states below them."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / self.alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > bound for s in self.counts[a].keys() | self.counts[b].keys()):
                return False
            todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.counts[into] += self.counts[state]
            for s, child in self.next[state].items():
                if s in self.next[into]:
                    todo.append((self.next[into][s], child))
                else:
                    self.next[into][s] = child

    def score(self, value: str) -> float:
        """Mean log-likelihood per character; minus infinity for a format never seen."""
        state, total = 0, 0.0
        for s in [*map(symbol, value), ""]:
            count = self.counts[state][s]
            if not count:
                return -math.inf
            total += math.log(count / self.counts[state].total())
            state = self.next[state].get(s, 0)
        return total / (len(value) + 1)


def infer_formats(found: DataFrame, examples: int = EXAMPLES) -> list[Automaton]:
    """One automaton for each kind that has labelled values; at most ``examples`` of each reach the driver."""
    values = found.select(F.explode("found").alias("f")).select("f.kind", "f.value").distinct()
    chosen = [values.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(examples).collect() for k in KINDS]
    return [Automaton([r.value for r in rows]) for rows in chosen if rows]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the ``spans`` of all credentials by start and then kind, the inferred ones last."""
    found = checkpoint(scan(docs, doc_id, text))
    formats = docs.sparkSession.sparkContext.broadcast(infer_formats(found))
    rank = {k: i for i, k in enumerate((*KINDS, INFERRED))}

    def judge(batches):
        for batch in batches:
            spans = []
            for own, others in zip(batch.column("found").to_pylist(), batch.column("others").to_pylist(), strict=True):
                more = [x for x in others if any(f.score(x["value"]) >= f.floor for f in formats.value)]
                spans.append(sorted(own + more, key=lambda x: (x["start"], rank[x["kind"]])) if more else own)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, type=_SPAN)], ["doc_id", "spans"])

    quiet = found.where(F.size("others") == 0).select("doc_id", F.col("found").alias("spans"))
    kind = found.schema["doc_id"].dataType.simpleString()
    return quiet.unionByName(found.where(F.size("others") > 0).mapInArrow(judge, f"doc_id {kind}, spans {_SPAN_DDL}"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    fixed = F.filter("spans", lambda s: s["kind"] != INFERRED)
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; clean rows stay as they are."""
    spans = find_secrets(docs).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans")).dropDuplicates(["_id"])
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left")
    # Overlapping spans are cut once: a span starts where the earlier ones have ended.
    pieces = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")), lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(F.col("text"), (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(mark)))
        .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at")))
    clean = F.concat(pieces["out"], F.substring(F.col("text"), (pieces["at"] + 1).cast("int"), F.length("text")))
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
