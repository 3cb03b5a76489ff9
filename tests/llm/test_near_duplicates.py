from __future__ import annotations

import random
import re

import numpy as np
import pytest

from strata.llm.components import connected_components
from strata.llm import near_duplicates as near_duplicates_module
from strata.llm.near_duplicates import keep_one_of_each, near_duplicates, sketch_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def smallest_reachable(n, links):
    at = list(range(n))
    find = lambda x: x if at[x] == x else find(at[x])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        at[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("group", [near_duplicates_module.GROUP, 4])
def test_agrees_with_all_pairs(spark, texts, monkeypatch, group):
    monkeypatch.setattr(near_duplicates_module, "GROUP", group)  # 4: nearly every group is cut
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(4000)}"
    docs = ["", None, "one", "ONE", "one two three four", "one\ttwo three  four\n", "one two three four five", "  "]
    passage = [word() for _ in range(40)]
    for _ in range(30):
        base = [word() for _ in range(draw.choice([5, 8, 20, 60, 200, 700]))] + passage * draw.randrange(2)
        docs.append(" ".join(base))
        for _ in range(draw.randrange(6)):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    sets = [shingles(x) for x in docs]
    links = [(a, b) for a in range(len(docs)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(len(docs), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts(docs)).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in range(len(docs))}
    assert sorted(r.doc_id for r in keep_one_of_each(texts(docs)).collect()) == sorted(set(expected))


def test_similar_sets_share_a_key():
    draw = np.random.default_rng(2)
    for n in [1, 2, 3, 4, 5, 7, 9, 12, 20, 40, 90, 300, 1000] * 12:
        base = draw.integers(0, 1 << 63, 2 * n, dtype=np.uint64)
        gone = int(draw.integers(0, n // 4 + 1))
        a, b = np.unique(base[:n]), np.unique(base[gone:n + int(draw.integers(0, max(1, (n - gone) * 4 // 3 - n + 1)))])
        both = len(np.intersect1d(a, b))
        if 4 * both >= 3 * (len(a) + len(b) - both):
            assert len(np.intersect1d(sketch_keys(a), sketch_keys(b)))


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 300), (7, 7), (50, 40)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys([*range(41), 50], 0), 100: 100, 200: 100, 300: 100}


def test_empty_table(spark, texts):
    assert near_duplicates(texts([])).count() == 0
