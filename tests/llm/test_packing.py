"""Packing: every piece is placed once, without gaps or overlaps, in nearly the fewest sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomnet.llm.packing import match_runs, pack_documents


def place_all(counts, capacity):
    lengths = np.array([n for n in sorted(counts, reverse=True) for _ in range(counts[n])], np.int64)
    runs = match_runs(counts, capacity)
    run = np.searchsorted(runs[:, 0], np.arange(len(lengths)), side="right") - 1
    return lengths, runs[run, 1] + np.arange(len(lengths)) - runs[run, 0], runs[run, 2]


def assert_gapless(rows, capacity):
    held = defaultdict(list)
    for sequence, offset, length in rows:
        held[sequence].append((offset, length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=200))
def test_runs_fill_like_one_by_one_best_fit(lengths):
    capacity = 40
    by_length, sequence, offset = place_all(Counter(lengths), capacity)
    used = assert_gapless(zip(sequence.tolist(), offset.tolist(), by_length.tolist()), capacity)
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, gap in enumerate(gaps) if gap >= length]
        if fits:
            gaps[min(fits, key=lambda i: gaps[i])] -= length
        else:
            gaps.append(capacity - length)
    assert used <= len(gaps)


def test_texts_are_packed_whole(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [None, "", "a b c", "a b c", "word, " * 40, "The end.", "x" * 5, "so it goes " * 9]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs.repartition(3), tokenizer_file, capacity=16).collect()
    tokenizer, want = Tokenizer.from_file(tokenizer_file), set()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 16)):
            part = ids[start : start + 16]
            want.add((i or None, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    total = sum(r.length for r in rows)
    assert assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 16) <= -(-total // 16) + 1


@pytest.mark.parametrize("rows", [[], [(1, "one")]])
def test_small_tables(spark, tokenizer_file, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file).count() == len(rows)
