from __future__ import annotations

import random

from strata.llm.secrets import Automaton, find_secrets, fixed_findings, redact_secrets

# All credentials in this file are made up for the tests.
KEY = "04dbebab91ab85687d33eeaaf9ac699e1188f962"


def test_fixed_patterns():
    spans = lambda text: [(k, a, b) for a, k, b, _ in fixed_findings(text)]
    assert spans(f'é token = "{KEY}" x') == [("assign", 2, 51), ("hex", 11, 51)]
    assert spans("token:secret:abcdefgh") == []
    assert spans("API_KEY=short") == [] and spans("apikey: 'longenough'") == [("assign", 0, 19)]
    assert spans("AKIAABCDEFGHIJKL AKIAABCDEFGHIJK") == [("access", 0, 16)]
    assert spans("a" * 31) == [] and spans("a" * 32) == [("hex", 0, 32)]


def test_automaton_accepts_the_format_it_was_shown():
    draw = random.Random(3)
    make = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    learned = Automaton(["sk_" + make(24) for _ in range(200)])
    fresh = ["sk_" + make(24) for _ in range(100)]
    assert sum(learned.score(x) >= learned.floor for x in fresh) >= 95
    assert learned.score("ordinaryWords2024andmore") < learned.floor


def test_findings_and_redaction(spark, texts):
    docs = [f'say token = "{KEY}" end', "plain", None, "", f"{KEY} {KEY}", f"no key: {KEY.upper()}", "w " * 150_000 + KEY]
    rows = {r.doc_id: r.spans for r in find_secrets(texts(docs)).collect()}
    for i, text in enumerate(docs):
        assert [(s.start, s.kind, s.end, s.value) for s in rows[i] if s.kind != "format"] == fixed_findings(text or "")
    clean = {r.doc_id: r.text for r in redact_secrets(texts(docs)).collect()}
    assert clean[0] == 'say [secret]" end' and clean[1] == "plain" and clean[2] is None and clean[3] == ""
    assert clean[4] == "[secret] [secret]" and clean[6] == "w " * 150_000 + "[secret]"
    assert find_secrets(texts([])).count() == 0
