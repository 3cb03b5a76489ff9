from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from strata.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, copy int"


def plain_report(turns):
    """Faults and cheapest repair by trying all edits; ``turns`` are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        content = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else "")
        seen.add((role, text))
    best = (4 * len(turns), "D" * len(turns), [])

    def extend(i, cost, edits, lines):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
            best = min(best, (cost, edits, lines))
        for role in ("user", "assistant"):
            extend(i, cost + 3, edits + "I", [*lines, (role, "")])
        if i < len(turns):
            _, own, text = turns[i]
            extend(i + 1, cost + 4, edits + "D", lines)
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                extend(i + 1, cost + more, edits + "K", [*lines, (own, text)])
                for role in ("user", "assistant"):
                    extend(i + 1, cost + more + 3, edits + "R", [*lines, (role, text)])

    extend(0, 0, "", [])
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, *best[:2]), best[2]


def test_equals_trying_all_edits(spark):
    # Made-up turns, many of them faulty on purpose.
    draw, rows = random.Random(11), []
    for conv in [None, *range(150)]:
        for _ in range(draw.randint(1, 5)):
            rows.append((conv, draw.choice([None, 1, 2, 3, 5, 9]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "Tool", "", None]),
                         draw.choice(["Yes.", "No!\n", "cut off", "", " \t", None, "Why? ", "Go."]), 7))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lines = defaultdict(list)
    for r in sorted(repaired_turns(table).collect(), key=lambda r: r.turn):
        lines[r.conv_id].append((r.role, r.text))
        assert r.turn == len(lines[r.conv_id]) - 1
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}
    assert set(found) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        report, repaired = plain_report(turns)
        assert found[conv][:-1] == report, turns
        assert lines[conv] == repaired
        assert found[conv][-1] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_long_conversation_in_pieces(spark):
    # Made-up turns: every 500th answer is missing and one text is very long.
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}." if i != 1000 else "long " * 400_000 + ".", 0) for i in range(20_000) if i % 1000 != 501]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert report.gaps == report.illegal == 20 and report.cost == 60 and report.blank == report.duplicate == 0
    assert report.audit.count("I") == 20 and len(report.audit) == 20_000


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.", 0), (1, 2, "assistant", "Hello.", 0), (2, 1, "user", "Hi.", 0), (None, 1, "user", "Hi.", 0)], SCHEMA)
    found = {r.conv_id: r for r in repair_report(turns.where("conv_id = 1"), of=turns).collect()}
    assert set(found) == {1, 2, None} and found[1].audit == "KK"
    assert tuple(found[2])[1:] == tuple(found[None])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
