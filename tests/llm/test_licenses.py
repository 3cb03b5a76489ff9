from __future__ import annotations

import re

from strata.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    ws = split(text)
    places = sorted((label, i) for label, p in PHRASES.items() for i in range(len(ws)) if ws[i:i + len(p.split())] == p.split())
    labels = set()
    runs = [ws[i:i + size] for size in {len(n.text.split()) for n in NOTICES} for i in range(max(1, len(ws) - size + 1))] if len(ws) < 1000 else []
    lines = [(split(line), None) for line in (text or "").split("\n")]
    for block, size in lines + [(x, len(x)) for x in runs]:
        own = set(block)
        labels |= {n.label for n in NOTICES if (size is None or size <= len(n.text.split())) and len(own & set(n.text.split())) >= 0.8 * len(set(n.text.split()))
                   and set(n.needs.split()) <= own and not own & set(n.without.split())}
    return len(ws), places, sorted(labels)


def test_agrees_with_every_comparison(spark, texts):
    docs = ["Released under the MIT License.", None, "", "the mit\nlicense", "MIT License mit license", "ends with mit", "license starts",
            "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.",
            "License the under released, says the MIT", "under the license", "x " * 200_000 + "\nApache License",
            "licensed under a version of 2.0 apache license", "Œmit license", "cc-by", "mit", "license"]
    got = {r.doc_id: (r.n_words, sorted((p.label, p.word) for p in r.phrases), sorted({n.label for n in r.notices}))
           for r in scan_licenses(texts(docs, 2)).collect()}
    assert got == {i: expected(x) for i, x in enumerate(docs)}


def check_labels(spark, texts, wanted):
    got = {r.doc_id: {n.label for n in r.notices} for r in scan_licenses(texts([text for text, _ in wanted])).collect()}
    assert got == {i: set(labels.split()) for i, (_, labels) in enumerate(wanted)}


def test_similar_licenses_are_told_apart(spark, texts):
    check_labels(spark, texts, [
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("Licensed under CC BY-SA 4.0.", "cc-by-sa"), ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"),
        ("Licensed under CC BY 4.0.", ""), ("Released under the BSD License", "bsd"), ("Released under the MIT License.", "mit"), ("Released under the license", ""),
        ("Licensed under the Apache License, Version 2.0.", "apache"), ("Licensed under the Example License, Version 2.0.", ""),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "")])


def test_notices_over_several_lines(spark, texts):
    check_labels(spark, texts, [
        ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that", "bsd"),
        ("A tool.\n\nReleased under\nthe MIT\nLicense.", "mit"), ("Licensed under CC\nBY-SA 4.0. More text follows.", "cc-by-sa"),
        ("This is subject to the terms of the\nMozilla Public License.", "mpl"), ("Released under\nthe terms of a license by some\nMIT people", ""),
        ("Licensed under CC\nBY-NC-SA 4.0", "cc-by-nc-sa"), ("Licensed under the\nApache License, Version 2.0", "apache")])


def test_empty_table(spark, texts):
    assert scan_licenses(texts([])).count() == 0
