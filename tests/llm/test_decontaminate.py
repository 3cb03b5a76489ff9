from __future__ import annotations

import re

from strata.llm.decontaminate import benchmark_hits, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    ws, hit, found = split(text), set(), set()
    for name, item in items:
        terms = split(item)
        for i in range(max(1, len(terms) - 9) if terms else 0):
            w = terms[i:i + 10]
            for s in range(len(ws) - len(w) + 1):
                if ws[s:s + len(w)] == w:
                    hit.update(range(s, s + len(w)))
                    found |= {str(name)} - {"None"}
    return len(ws), len(hit), sorted(found)


def test_agrees_with_plain_search(spark, texts):
    passage = " ".join(f"Wé{i % 13}rd" for i in range(25))
    items = [(3, passage), (10, "short one"), (2, "a a a a a a a a a a a"), (4, ""), (5, None), (3, passage), (None, "an item that has no name")]
    docs = ["", None, passage, f"x {passage[:-9]}! short\none short ONE", " ".join(["a"] * 30), "short", "one short two",
            "...", passage.upper() + " tail " + passage, "b " * 300_000 + passage, "a " * 9, passage, "À" + passage, "here is an item that has no name at all"]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(texts(docs), table).collect()}
    assert got == {i: expected(x, items) for i, x in enumerate(docs)}


def test_proximity_finds_swapped_words(spark, texts):
    item = "one two three four five six seven eight nine ten"
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    row = benchmark_hits(texts(["one three two four five six seven eight nine ten"]), table).first()
    assert (row.n_hit, row["items"], row.near_items) == (0, [], ["1"])


def test_empty_tables_and_removal(spark, texts):
    table = spark.createDataFrame([(1, "gold standard answer")], "item_id long, text string")
    assert benchmark_hits(texts([]), table).count() == 0
    assert benchmark_hits(texts(["x"]), table.limit(0)).first().n_hit == 0
    docs = texts(["the gold standard answer", "clean", None])
    kept = remove_contaminated(docs, table)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
