from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from strata.llm.repeated_passages import remove_repeats


def test_agrees_with_every_string(spark, texts):
    draw = random.Random(9)
    text = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    a, b = text(700), text(260)
    docs = [None, "", a, a, a[100:400] + text(300), text(50) + b + text(90) + b, b[:199], b[:200], "x" * 230, "ab" * 110, text(900), text(150) + a[250:470], "xyz" * 100 + text(20)]
    line = text(230)
    docs += [text(draw.randrange(90, 200)) + line + text(150) for _ in range(12)] + [line[:210] + text(300), (text(61) + b[40:259]) * 3, "é" * 40_000 + a]
    data = [(d or "").encode() for d in docs]
    seen = Counter(x[i:i + 200] for x in data for i in range(len(x) - 199))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(texts(docs).withColumns({x: F.lit(1) for x in ("doc", "starts", "later", "keys", "_doc")})).collect()}
    for k, x in enumerate(data):
        gone = [False] * len(x)
        for i in range(len(x) - 199):
            if seen[x[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert got[k] == (len(x), sum(gone), runs, bytes(c for c, g in zip(x, gone, strict=True) if not g)), k
    assert remove_repeats(texts([])).count() == 0
