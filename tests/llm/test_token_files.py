from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.files import scratch_folder
from strata.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files
from strata.llm.tokens import tokenizer_file


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 1 << 40), max_size=700))
def test_elias_fano_round_trip(values):
    numbers = np.array(sorted(values), dtype=np.int64)
    coded = EliasFano.decode(EliasFano.encode(numbers))
    assert coded.all().tolist() == numbers.tolist()
    assert [coded.select(i) for i in range(0, len(numbers), 37)] == numbers[::37].tolist()


def test_elias_fano_is_small():
    numbers = np.arange(100_000) * 700
    assert len(EliasFano.encode(numbers)) < 100_000 * (2 + 9.5 + 0.2) / 8


def test_files_round_trip(spark, texts):
    docs = ["one two", None, "", "Three. four\nfive", "w " * 200_000, *(f"text number {i}" for i in range(700))]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = write_token_files(texts(docs, 5), scratch_folder(spark, "test"), tokenizer_file("word_bpe_49k.json"), 2)
    got = {r.doc_id: r for r in read_token_files(files).collect()}
    start = 0
    for i, text in enumerate(docs):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    first = TokenFile(files.orderBy("first_id").first().path)
    assert first.document(3).tolist() == [*plain.encode(docs[3], add_special_tokens=False).ids, 2]
    assert read_token_files(write_token_files(texts([]), scratch_folder(spark, "test"), tokenizer_file("word_bpe_49k.json"), 2)).count() == 0
