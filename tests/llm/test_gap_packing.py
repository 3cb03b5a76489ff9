from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.gap_packing import pack_whole_documents, packed_whole_documents, place_lengths

TEXTS = ["", None, "Hello wörld.\nNew line", "x<|endoftext|>y", "日本語 テスト", "word " * 2047, "word " * 2048, "word " * 9000, "a b c " * 400, "a b c " * 400]


def sequences_of(plan, histogram):
    """Every sequence's lengths in the order of their offsets."""
    found = defaultdict(list)
    for i, (length, rank, first, offset) in enumerate(plan.tolist()):
        last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else histogram[length]
        for k in range(last - rank):
            found[first + k].append((offset, length))
    return [sorted(x) for x in found.values()]


def one_by_one(lengths, capacity):
    """Number of sequences by the rule, a document at a time."""
    gaps, n = Counter(), 0
    for length in sorted(lengths, reverse=True):
        def squares(gap):
            after = gaps.copy()
            after[gap] -= 1
            if gap > length:
                after[gap - length] += 1
            return sum(x * x for x in after.values())
        fits = [g for g in sorted(gaps) if g >= length and gaps[g]]
        if fits:
            gap = min(fits, key=squares)
            gaps[gap] -= 1
        else:
            gap, n = capacity, n + 1
        if gap > length:
            gaps[gap - length] += 1
    return n, +gaps


@pytest.mark.parametrize("steps", [1 << 16, 4000])
def test_places_every_length_and_wastes_little(steps):
    draw = random.Random(5)
    histogram = Counter(min(512, 1 + int(draw.expovariate(1 / 150))) for _ in range(20_000))
    found = sequences_of(place_lengths(histogram, 512, steps), histogram)
    assert Counter(length for x in found for _, length in x) == histogram
    for pieces in found:
        end = 0
        for offset, length in pieces:
            assert offset == end
            end += length
        assert end <= 512
    assert len(found) <= 1.002 * sum(k * v for k, v in histogram.items()) / 512 + 1


def test_follows_the_rule():
    draw = random.Random(2)
    for _ in range(30):
        lengths = [draw.randint(1, 60) for _ in range(draw.randint(0, 80))]
        histogram = Counter(lengths)
        found = sequences_of(place_lengths(histogram, 60), histogram)
        gaps = Counter(60 - sum(length for _, length in x) for x in found)
        del gaps[0]
        assert (len(found), gaps) == one_by_one(lengths, 60)


def test_half_full_lengths_share_sequences():
    assert len(sequences_of(place_lengths({520: 999, 1500: 999, 28: 999}), {520: 999, 1500: 999, 28: 999})) == 999


def check(rows, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert set(by_doc) == set(range(len(texts)))
    for d, pieces in by_doc.items():
        ids = plain.encode(texts[d] or "", add_special_tokens=False).ids + [0]
        pieces.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [(i, a, min(2048, len(ids) - a)) for i, a in enumerate(range(0, len(ids), 2048))]
        yield from ((r, ids[r.start:r.start + r.length]) for r in pieces)


def test_documents_stay_whole(spark, texts):
    for r, ids in check(pack_whole_documents(texts(TEXTS * 2)).collect(), TEXTS * 2):
        assert np.frombuffer(r.ids, "<u2").tolist() == ids


def test_checksums_and_empty_table(spark, texts, tmp_path):
    for name, rows in {"some": TEXTS, "none": []}.items():
        texts(rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = packed_whole_documents(spark, f"{tmp_path}/{name}").collect()
        for r, ids in check(found, rows):
            assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4"))


def test_rare_lengths_are_placed_one_by_one_in_any_table():
    histogram = dict.fromkeys(range(1, 2049), 40)  # more than 65,536 pieces in all
    assert np.array_equal(place_lengths(histogram), place_lengths(histogram, steps=1 << 40))
