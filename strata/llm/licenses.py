"""Find license notices: exact phrases, and text blocks that contain most of a notice's words.

Text blocks are the lines of a document, and all runs of words as long as a notice, which find notices
that are wrapped over several lines. A notice is a set of words; a block contains it when it
holds at least ``CONTAINMENT`` of them, all words that tell the license from others among them, and no
word of a different one. The words of all notices are ordered by their frequency in
the whole corpus, rarest first, and three filters avoid most comparisons without losing a match:

* prefix: a matching block holds one of a notice's first ``size - needed + 1`` words;
* position: if the first shared word is the i-th of the notice, at most ``size - i`` can be shared;
* length: a block with fewer distinct words than needed can't match.

Odd input: a null or word-free text has no words, no labels and score 0.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import blocks, documents, hash_word, text_bytes, words

CONTAINMENT = 0.8

PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


class Notice(NamedTuple):
    """A license's text, the words that must be there, and those of similar licenses."""

    label: str
    text: str
    needs: str
    without: str = ""


NOTICES = [
    Notice("apache", "licensed under the apache license version 2 0", "apache"),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache"),
    Notice("bsd", "released under the bsd license", "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution binary"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc nc", "sa nd"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "commons noncommercial", "sharealike noderivatives"),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc nc sa"),
    Notice("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license", "commons noncommercial sharealike"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc sa", "nc"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "commons sharealike", "noncommercial"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "gnu general", "lesser affero"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
           "gnu general", "lesser affero"),
    Notice("mit", "released under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
           "to deal in the software without restriction", "permission charge restriction"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla"),
]


def word_counts(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """How often each word of a given list occurs in all texts."""
    hashes = np.array([hash_word(w) for w in vocabulary], dtype=np.uint64)
    order = np.argsort(hashes)
    keys = hashes[order]

    def count(batches):
        total = np.zeros(len(keys), dtype=np.int64)
        for block in blocks(batches):
            found = words(block).hashes
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            total += np.bincount(at[keys[at] == found], minlength=len(keys))
        yield pa.RecordBatch.from_pydict({"word": order.astype(np.int64), "n": total})

    sums = text_bytes(docs, text=text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r.word: r.n for r in sums.collect()}
    return {w: found.get(i, 0) for i, w in enumerate(vocabulary)}


class NoticeIndex:
    """Notices as word numbers in frequency order, and which prefix words lead to which notice."""

    def __init__(self, notices: list[Notice], phrases: dict[str, str], counts: dict[str, int], containment: float):
        ranked = sorted(counts, key=lambda w: (counts[w], w))
        number = {w: i for i, w in enumerate(ranked)}
        hashes = np.array([hash_word(w) for w in ranked], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.keys = hashes[self.order]
        self.phrases = {label: [number[w] for w in phrase.split()] for label, phrase in phrases.items()}
        self.notices, self.lengths, self.prefixes = [], [], {}
        for k, notice in enumerate(notices):
            terms = sorted({number[w] for w in notice.text.split()})
            needed = math.ceil(containment * len(terms) - 1e-9)
            self.lengths.append(len(notice.text.split()))
            self.notices.append((notice.label, frozenset(terms), needed, *({number[w] for w in x.split()} for x in (notice.needs, notice.without))))
            for i, term in enumerate(terms[:len(terms) - needed + 1]):
                self.prefixes.setdefault(term, []).append((k, i))
        self.lead = np.zeros(len(ranked) + 1, dtype=bool)
        self.lead[list(self.prefixes)] = True

    def numbers(self, found: np.ndarray) -> np.ndarray:
        """Word numbers of hashes; -1 for other words."""
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        return np.where(self.keys[at] == found, self.order[at], -1)

    def contained(self, line: np.ndarray) -> dict[str, float]:
        """Notices that a line contains, with the share of their words."""
        own = set(line.tolist()) - {-1}
        shares = {}
        for term in sorted(own & self.prefixes.keys()):
            for k, i in self.prefixes[term]:
                label, terms, needed, needs, without = self.notices[k]
                if min(len(terms) - i, len(own)) < needed or not needs <= own or own & without:
                    continue
                shared = len(own & terms)
                if shared >= needed:
                    shares[label] = max(shares.get(label, 0.0), shared / len(terms))
        return shares

    def wrapped(self, text: np.ndarray, at: int, found: dict[str, int]) -> list[dict]:
        """Notices in runs of words around ``at``, a prefix word; ``found`` has where each label's last match ends."""
        matches = []
        for k, _ in self.prefixes[int(text[at])]:
            label, terms, needed, needs, without = self.notices[k]
            size = self.lengths[k]
            low = max(0, at - size + 1)
            near = text[low:at + size].tolist()
            if at < found.get(label, 0) or not needs <= (own := set(near)) or len(own & terms) < needed:
                continue
            runs = [(len(run & terms), -a) for a in range(max(1, min(at - low, len(near) - size) + 1))
                    if needs <= (run := set(near[a:a + size])) and not run & without]
            if runs and max(runs)[0] >= needed:
                shared, a = max(runs)
                matches.append({"label": label, "word": low - a, "share": shared / len(terms)})
                found[label] = low - a + size
        return matches


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: list[Notice] = NOTICES,
                  phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """Per document: phrase places, labels of phrases, and every notice found with its block's first word and share."""
    vocabulary = sorted({w for x in (*(f"{n.text} {n.without}" for n in notices), *phrases.values()) for w in x.split()})
    index = NoticeIndex(notices, phrases, word_counts(docs, vocabulary, text), containment)
    kind = docs.schema[doc_id].dataType.simpleString()
    found_type = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))

    def scan(batches):
        for block in blocks(batches):
            spans = words(block)
            n, first = len(block.starts), spans.first
            numbers = index.numbers(spans.hashes)
            places: list[list[dict]] = [[] for _ in range(n)]
            matches: list[list[dict]] = [[] for _ in range(n)]
            for label, phrase in index.phrases.items():
                at = np.flatnonzero(numbers[:max(0, len(numbers) - len(phrase) + 1)] == phrase[0])
                for k, term in enumerate(phrase[1:], 1):
                    at = at[numbers[at + k] == term]
                doc = np.searchsorted(first, at, side="right") - 1
                for d, a in zip(doc.tolist(), at.tolist(), strict=True):
                    if a + len(phrase) <= first[d + 1]:
                        places[d].append({"label": label, "word": int(a - first[d]), "share": 1.0})
            leads = np.flatnonzero(index.lead[numbers])
            if len(leads):
                breaks = np.searchsorted(spans.starts, np.union1d(np.flatnonzero(block.data == 10), block.starts))
                breaks = np.append(breaks, len(numbers))
                line = np.searchsorted(breaks, leads, side="right") - 1
                doc = np.searchsorted(first, leads, side="right") - 1
                last, found = (-1, -1), {}
                for at, i, d in zip(leads.tolist(), line.tolist(), doc.tolist(), strict=True):
                    start = int(first[d])
                    if d != last[0]:
                        found = {}
                    if (d, i) != last:
                        shares = index.contained(numbers[breaks[i]:breaks[i + 1]])
                        matches[d] += [{"label": x, "word": int(breaks[i]) - start, "share": s} for x, s in shares.items()]
                        found |= dict.fromkeys(shares, int(breaks[i + 1]) - start)
                        last = (d, i)
                    matches[d] += index.wrapped(numbers[start:first[d + 1]], at - start, found)
            yield pa.RecordBatch.from_pydict({"doc_id": block.rows.column(doc_id), "n_words": spans.counts(),
                                              "phrases": pa.array(places, type=found_type), "notices": pa.array(matches, type=found_type)})

    found = "array<struct<label: string, word: bigint, share: double>>"
    return text_bytes(docs, doc_id, text=text).mapInArrow(scan, f"doc_id {kind}, n_words bigint, phrases {found}, notices {found}")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of each document, with the places of exact phrases and the best containment."""
    found = scan_licenses(documents(spark, data_dir))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in columns)))), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
                        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"))
