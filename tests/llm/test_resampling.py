"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from loomnet.llm import resampling
from loomnet.llm.resampling import resample


def plain(docs, target, percent, least_words=20):
    def runs(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    s, t = (Counter(bucket(r) for text in texts for r in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    S, T = s.total(), t.total()
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in map(bucket, found)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= least_words))
    order = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {doc_id: i for i, (_, doc_id) in enumerate(order[: len(order) * percent // 100], 1)}
    return {r[:4] + (rank.get(r[0]),) for r in rows}


def test_against_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 40)
    # Made-up texts for the test.
    vocabulary = ["The", "capital", "größe", "x1", "of", "île", "A-b", "don't", "日本", "\t", "12.5", "Zoo"]
    docs = [(i, " ".join(vocabulary[(i * j + j // 3) % (3 + i % 10)] for j in range(i % 45))) for i in range(150)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (1003, "word " * 5000), (1004, docs[44][1])]
    target = ["The capital of île x1", None, "Zoo Zoo 12.5 of", ""]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    assert {tuple(r) for r in resample(frame, items, 30).collect()} == plain(docs, target, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30), (2, "b " * 30)], "doc_id long, text string")
    assert resample(none, some, 25).count() == 0
    assert {tuple(r) for r in resample(some, none, 50).collect()} == plain([(1, "a " * 30), (2, "b " * 30)], [], 50)
