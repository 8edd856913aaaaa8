"""Byte-level BPE against the tiktoken library, and round trips."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loomnet.llm import byte_pairs
from loomnet.llm.byte_pairs import SPLIT_PATTERN, BytePairs, decode_ids, encode_texts, slices

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PAIRS = BytePairs(RANKS)
REFERENCE = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=PAIRS.ranks, special_tokens={})
# Made-up odd texts for the test.
ODD = ["", " ", "\n\n  \n x", "a" * 3000, "aaab" * 200, "l'été n'est  pas fini !?\t", "größer 12345 3.14e-9", "日本語 テキスト 🙂🙂", "I'll we've 'tis", "\x00\x7f   x", "don't" * 40, "==" * 77 + "->"]


def expected(text):
    return np.array(REFERENCE.encode_ordinary(text), "<u4").tobytes()


def test_odd_texts():
    assert PAIRS.encode(ODD) == [expected(t) for t in ODD]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]) | st.sampled_from("abe 's\n"), max_size=60), max_size=5))
def test_any_texts(texts):
    ids = PAIRS.encode(texts)
    assert ids == [expected(t) for t in texts]
    assert [PAIRS.decode(i).decode() for i in ids] == texts


def test_a_merge_can_make_way_for_a_lower_rank(tmp_path):
    # Made-up ranks for the test: after "bc" is merged, "abc" has the lower rank and comes next.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"cb": 258, b"abcb": 259}
    file = tmp_path / "few.tiktoken"
    file.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for t, r in ranks.items()))
    pairs = BytePairs(str(file))
    reference = tiktoken.Encoding("few", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcbcabc", "bcbcabcbabc", "abcabcabcb"):
        assert np.frombuffer(pairs.encode([text])[0], "<u4").tolist() == reference.encode_ordinary(text)


def test_slices_split_like_the_whole():
    text = " ".join(["word,", "  two", "x\n y", "3.5", "é"] * 40)
    parts = list(slices(text, 17))
    assert len(parts) > 20 and "".join(parts) == text
    assert [p for part in parts for p in PAIRS.split(part)] == PAIRS.split(text)


def test_tables(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE", 50)
    rows = [(i, t, "clash") for i, t in enumerate([*ODD, None, ODD[5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)
    encoded = encode_texts(docs, RANKS)
    assert encoded.columns == ["doc_id", "decoded", "ids"]
    found = {r.doc_id: (r.ids, r.decoded) for r in decode_ids(encoded, RANKS).collect()}
    assert found == {i: (expected(t or ""), (t or "").encode()) for i, t, _ in rows}
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
