"""Removal of repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomnet.llm.repeats import suffix_order, trimmed_documents, without_repeats


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=30) | st.text("ab", max_size=30).map(str.encode), max_size=6))
def test_two_stage_order(texts):
    joined, ends, order = suffix_order(texts, 1)
    found = [joined[i : ends[i]] for i in order]
    assert sorted(order.tolist()) == list(range(len(joined)))
    assert [f[:1] for f in found] == sorted(f[:1] for f in found)
    for length in (3, 9):
        joined, ends, order = suffix_order(texts, length)
        found = [joined[i : i + length] for i in order if ends[i] - i >= length]
        assert found == sorted(joined[i : i + length] for i in range(len(joined)) if ends[i] - i >= length)


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        rest = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), hashlib.sha256(rest).hexdigest()))
    return out


def made_up_texts(rng):
    def words(n):
        return " ".join(rng.choice(["the", "of", "größe", "a", "xy", "lorem"]) + str(rng.randrange(99)) for _ in range(n))

    passages = [words(n) for n in (24, 26, 30, 60, 200)]
    texts = [None, "", "a" * 900, "ab" * 300, "a" * 120, words(30)]
    texts += [" ".join(rng.choice([*passages, words(rng.randrange(40))]) for _ in range(rng.randrange(1, 5))) for _ in range(60)]
    near = words(150)
    texts += [near[:i] + "#" + near[i + 1 :] for i in range(5, 600, 60)]
    return [*texts, *texts[20:24]]


@pytest.mark.parametrize("length", [130, 200])
def test_against_brute_force(spark, length):
    texts = made_up_texts(random.Random(length))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = {r.doc.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in without_repeats(docs, length).collect()}
    want = plain([(t or "").encode() for t in texts], length)
    assert [got[i] for i in range(len(texts))] == want
    trimmed = trimmed_documents(docs, length)
    assert trimmed.columns == docs.columns
    assert {r.doc_id for r in trimmed.collect()} == {i for i, w in enumerate(want) if w[1] < w[0] or not w[0]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs).count() == 0 and trimmed_documents(docs).count() == 0
