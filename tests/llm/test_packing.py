from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from strata.llm.packing import cut_documents, cuts, pack, pack_documents, plan_sequences
from strata.llm.tokens import Encoder, tokenizer_file
from strata.session import checkpoint

TEXTS = ["", None, "Hello wörld.\nNew line, don't stop 123  double", " lead", "trail \n", "tab\there", "a\n\nb \n c", "\x1cx y", "x<|endoftext|>y",
         "İstanbul ΑΣ ſ", "nb sp", "\n", " ", "word " * 3000, "naïve café " * 700, "日本語 テスト", "é combining", "'s it's ' s", "a" * 5000]


def test_encoder_equals_the_tokenizer():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain, encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), Encoder(tokenizer_file(name))
        for text in TEXTS[2:] + TEXTS[:1]:
            assert np.frombuffer(encode(text), encode.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, (name, text[:40])


def check_sequences(rows, capacity):
    at = defaultdict(list)
    for r in rows:
        at[r.sequence_id].append((r.offset, r.length))
    for pieces in at.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(at)


def test_packs_every_id_once(spark, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(texts(TEXTS * 3)).collect()
    check_sequences(rows, 1024)
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    assert sorted(by_doc) == list(range(len(TEXTS) * 3))
    for d, pieces in by_doc.items():
        ids = plain.encode(TEXTS[d % len(TEXTS)] or "", add_special_tokens=False).ids + [0]
        end = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:end], dtype="<u4"))
        assert end == len(ids)


def test_cuts_what_no_pattern_fills(spark, texts):
    """All documents have one of a few lengths above half a sequence."""
    encode = Encoder(tokenizer_file("byte_bpe_50k.json"))
    for lengths in ((530,), (700,), (520, 530, 700)):
        docs = [" a" * (lengths[i % len(lengths)] - 1) for i in range(300)]
        rows = pack_documents(texts(docs)).collect()
        sequences = check_sequences(rows, 1024)
        assert sum(r.length for r in rows) == sum(len(x) // 2 + 1 for x in docs) > 0.97 * 1024 * sequences, lengths
        by_doc = defaultdict(list)
        for r in rows:
            by_doc[r.doc_id].append(r)
        for d, pieces in by_doc.items():
            ids, end = np.frombuffer(encode(docs[d]), encode.dtype).astype("<u4").tolist() + [0], 0
            for r in sorted(pieces, key=lambda r: r.start):
                assert r.start == end and r.ids_crc32 == zlib.crc32(np.array(ids[end:end + r.length], dtype="<u4"))
                end += r.length
            assert end == len(ids)


def test_plan_wastes_little():
    draw = random.Random(5)
    for most in (1023, 300):
        histogram = defaultdict(int)
        for _ in range(20_000):
            for a, b in pairwise(cuts(min(most, 1 + int(draw.expovariate(1 / 350))), 1024)):
                histogram[b - a] += 1
        histogram[1024] = 7
        places = plan_sequences(histogram)
        dealt = defaultdict(int)
        for length, a, b, _, _ in places:
            dealt[length] += b - a
        assert dealt == histogram
        sequences = max((p + (b - a - 1) * step + length - 1) // 1024 + 1 for length, a, b, p, step in places)
        total = sum(k * v for k, v in histogram.items())
        assert sequences <= 1.005 * total / 1024 + 1
    assert plan_sequences({}) == []


def test_empty_table(spark, texts):
    assert pack(checkpoint(cut_documents(texts([]), tokenizer_file("byte_bpe_50k.json")))).count() == 0
