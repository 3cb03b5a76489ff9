"""Repair conversations whose turns are missing, repeated, cut off or in the wrong role.

A conversation should read as ``GRAMMAR`` says: nothing, or an optional system turn and then pairs of a
user and an assistant turn. Turns are parsed by a shift-reduce automaton that follows every repair at
once. Each turn can be kept, given another role or deleted, and empty turns can be inserted, all at a
cost. The possible stacks share their lower parts; of stacks with equal tops only that of the least
(cost, edits) is followed on, since what may come next depends on the top alone. Stacks more than
``SLACK`` dearer than the cheapest can't win any more and are given up, so that all that are left soon
agree on the earlier turns. Those are then put out, and memory stays small however long a conversation is.

Costs: keep 0, another role 3, insert 3, delete 4, and 3 more for a turn that is cut off and not deleted.
Blank turns and repeats are always deleted. Among equally cheap repairs the one whose edits (``K``, ``R``,
``I``, ``D``) come first in ASCII order is taken.

A conversation is read in order by one task, which holds only its undecided turns.

Odd input: turns come by number, those without one first, and by role and text where numbers are equal. A
null role or text is a single space, so such a role is never valid and such a text is blank. Turns with a
null conversation id form one conversation. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ship_package

# Conversation, its pairs and one pair, over the initials of system, user and assistant; $ is the end.
GRAMMAR = (("start", "C$"), ("C", ""), ("C", "sT"), ("C", "T"), ("T", "TP"), ("T", "P"), ("P", "ua"))
REROLE, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3
SLACK = DELETE + INSERT  # what any stack needs at most to do as well as another from here on
SETTLE = 64
SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}


def _closed(items: Iterable[tuple[int, int]]) -> frozenset[tuple[int, int]]:
    """Grammar positions (rule, place) with those of all rules that can begin there."""
    items = set(items)
    while True:
        wanted = {GRAMMAR[rule][1][at] for rule, at in items if at < len(GRAMMAR[rule][1])}
        more = {(i, 0) for i, (head, _) in enumerate(GRAMMAR) if head in wanted} - items
        if not more:
            return frozenset(items)
        items |= more


def _after(state: frozenset, symbol: str) -> frozenset:
    return _closed((rule, at + 1) for rule, at in state if GRAMMAR[rule][1][at:at + 1] == symbol)


def _read(stack: tuple, symbol: str) -> tuple | None:
    """The stack (state, stack below) after ``symbol``, with finished rules replaced by their heads."""
    while not (state := _after(stack[0], symbol)):
        finished = [rule for rule, at in stack[0] if at == len(GRAMMAR[rule][1])]
        if not finished:
            return None
        head, body = GRAMMAR[finished[0]]
        for _ in body:
            stack = stack[1]
        stack = (_after(stack[0], head), stack)
    return state, stack


def _automaton() -> tuple[list[int], list[dict[str, int]], set[int]]:
    """For each reachable stack: its top, the stack after each role, and whether the conversation may end."""
    stacks, moves = [(_closed([(0, 0)]), None)], []
    for stack in stacks:  # grows while it is read; a finished pair leaves the stack, so few differ
        moves.append({})
        for symbol in "sua":
            if to := _read(stack, symbol):
                if to not in stacks:
                    stacks.append(to)
                moves[-1][symbol] = stacks.index(to)
    tops = [state for state, _ in stacks]
    return [tops.index(top) for top in tops], moves, {i for i, stack in enumerate(stacks) if _read(stack, "$")}


_TOP, _MOVES, _ENDS = _automaton()


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self):
        self.live: dict[int, tuple[int, str, int]] = {}  # by top: cost, edits not yet settled, stack
        self.audit: list[str] = []
        self.turns: list[tuple[str, str]] = []
        self.next = "u"
        self._follow([(0, "", 0)])

    def _follow(self, found: list[tuple[int, str, int]]) -> None:
        """Keep the best of equal tops among ``found`` and what insertions make of them."""
        live: dict[int, tuple[int, str, int]] = {}
        bound = min(found)[0] + SLACK
        for option in found:  # grows while it is read
            cost, edits, stack = option
            top = _TOP[stack]
            if cost <= bound and (top not in live or option < live[top]):
                live[top] = option
                found += [(cost + INSERT, edits + "I", to) for symbol, to in _MOVES[stack].items() if symbol in ROLES]
        self.live = live

    def read(self, role: str, text: str, fault: str | None) -> None:
        found = []
        for cost, edits, stack in self.live.values():
            found.append((cost + DELETE, edits + "D", stack))
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + CUT_OFF * (fault == "truncated")
            for symbol, to in _MOVES[stack].items():
                if symbol == role[:1]:
                    found.append((kept, edits + "K", to))
                elif symbol in ROLES:
                    found.append((kept + REROLE, edits + "R", to))
        self._follow(found)
        self.turns.append((role, text))

    def settled(self) -> Iterator[tuple[str, str]]:
        """Repaired turns on which all stacks agree, each once."""
        edits = commonprefix([edits for _, edits, _ in self.live.values()])
        self.live = {top: (cost, own[len(edits):], stack) for top, (cost, own, stack) in self.live.items()}
        self.audit.append(edits)
        at = 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.turns[at]
            at += edit != "I"
            if edit == "D":
                continue
            role = role if edit == "K" else ROLES[self.next]
            self.next = "a" if role[:1] == "u" else "u"
            yield role, text
        del self.turns[:at]

    def finish(self) -> int:
        """Settle on the cheapest stack that may end here; returns its cost."""
        best = min(option for option in self.live.values() if option[2] in _ENDS)
        self.live = {0: best}
        return best[0]


def _in_order(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns by conversation and number; ``copy`` counts equal turns of a conversation from 1."""
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = conversations.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), space(role).alias("role"), space(text).alias("text"))
    equal = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(equal)).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, repaired turn, None) for every turn, then (conversation, None, report)."""
    key, repair = None, None

    def close():
        cost = repair.finish()
        for line in repair.settled():
            yield key, line, None
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        yield key, None, (gaps, faults["blank"], faults["duplicate"], faults["truncated"], faults["illegal"], cost, "".join(repair.audit))

    for batch in batches:
        for own, turn, role, text, copy in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or own != key:
                if repair:
                    yield from close()
                key, repair, faults, numbers, before, read = own, Repair(), Counter(), None, None, 0
            content = text.rstrip(SPACE)
            fault = "blank" if not content else "duplicate" if copy > 1 else "truncated" if content[-1] not in ".!?" else None
            faults[fault] += 1
            faults["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None:
                first, last, n = numbers or (turn, None, 0)
                numbers = first, turn, n + (turn != last)
            repair.read(role, text, fault)
            read += 1
            if read % SETTLE == 0:
                for line in repair.settled():
                    yield key, line, None
    if repair:
        yield from close()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` characters of text."""
    held, used = [], 0
    for row in rows:
        held.append(row)
        used += 100 + sum(len(x) for x in row if isinstance(x, str))
        if used >= size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, used = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def repaired_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""
    ship_package(conversations.sparkSession)
    ordered = _in_order(conversations, conv_id, turn, role, text)

    def lines(batches):
        number = 0
        for key, line, report in _repairs(batches):
            if report:
                number = 0
            else:
                yield key, number, *line
                number += 1

    def repair(batches):
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            yield from _in_batches(lines(chain([first], batches)), schema)

    return ordered.mapInArrow(repair, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, turn bigint, role string, text string")


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(conversations: DataFrame, of: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and repair of each conversation, and the SHA-256 of its repaired ``role:text`` lines.

    ``gaps`` counts the turn numbers missing between the smallest and the largest, ``illegal`` the neighbouring
    turns whose roles can't follow each other, and the other counts each turn's first fault. ``of`` lists the
    ids to report on, each once in the result; an id without turns has nothing but zeros.
    """
    ship_package(conversations.sparkSession)
    ordered = _in_order(conversations, conv_id, turn, role, text)

    def reports(batches):
        digest, joint = hashlib.sha256(), ""
        for key, line, report in _repairs(batches):
            if report:
                yield key, *report, digest.hexdigest()
                digest, joint = hashlib.sha256(), ""
            else:
                digest.update(f"{joint}{line[0]}:{line[1]}".encode())
                joint = "\n"

    def repair(batches):
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), *((name, pa.int64()) for name in REPORT), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield from _in_batches(reports(chain([first], batches)), schema)

    kind = ordered.schema["conv_id"].dataType.simpleString()
    found = ordered.mapInArrow(repair, f"conv_id {kind}, {', '.join(f'{name} bigint' for name in REPORT)}, audit string, repaired_sha256 string")
    if of is None:
        return found
    ids = of.select(F.col(conv_id).alias("_id")).distinct()
    empty = {**dict.fromkeys(REPORT, F.lit(0).cast("long")), "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(found, ids["_id"].eqNullSafe(found["conv_id"]), "left").select(
        F.col("_id").alias("conv_id"), *(F.coalesce(F.col(name), default).alias(name) for name, default in empty.items()))
