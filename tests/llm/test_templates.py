"""Benchmark decontamination: verbatim and re-parameterised questions are found, others are not."""

from __future__ import annotations

import random

import pytest

from loomnet.llm.templates import clean_documents, contaminations

QUESTION = "A train leaves Paris with Anna at 9:30 and covers 120 km before noon. How many hours does Anna need if the train keeps the speed of 40 km per stop?"
OTHER = "Why do the leaves of many trees turn red or yellow before they fall to the ground in cold regions of the world?"
CHANGED = "A train leaves New York with Bob at 7:15 and covers 300 miles before noon. How many minutes does Bob need if the train keeps the speed of 25 m per stop?"


def filler(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, QUESTION, "clash"), (2, OTHER, "clash"), (3, "Yes or no?", None), (4, None, None), (5, "", None)]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


@pytest.mark.parametrize("block_chars", [8_000_000, 50])
def test_leaks_are_found(spark, benchmark, block_chars):
    texts = {
        10: QUESTION,
        11: f"{filler(1)} {QUESTION}\n{filler(2)}",
        12: f"{filler(3)}. {CHANGED} {filler(4)}",
        14: filler(5, 3000) + " " + OTHER,
        15: "yes or no",
        20: f"{filler(6)} yes or no {filler(7)}",
        21: filler(8),
        22: None,
        23: "",
        24: "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
        25: " ".join(OTHER.split()[:10]) + " " + filler(9),
    }
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()] * 2, "doc_id long, text string, item_id int")
    found = contaminations(docs, benchmark, block_chars=block_chars).collect()
    pairs = sorted((r.doc_id, r.item_id) for r in found)
    want = {(10, 1), (11, 1), (12, 1), (14, 2), (15, 3)}
    assert {p for p in pairs} == want and len(pairs) == 2 * len(set(pairs))
    kept = clean_documents(docs, benchmark, block_chars=block_chars)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(20, 26)] * 2)


def test_placeholders_must_agree(spark):
    item = spark.createDataFrame([(1, "so said Anna to Bob when Anna met Bob and Bob saw that Anna had left Bob for good")], "item_id long, text string")
    same = "so said Carl to Dora when Carl met Dora and Dora saw that Carl had left Dora for good"
    mixed = "so said Carl to Dora when Emil met Finn and Gina saw that Hugo had left Iris for good"
    docs = spark.createDataFrame([(1, same), (2, mixed)], "doc_id long, text string")
    assert [r.doc_id for r in contaminations(docs, item).collect()] == [1]


def test_every_item_is_found_in_longer_texts(spark):
    items = {
        1: "What is the capital of France?",
        2: "What comes next: 2, 4, 8, 16, 32, 64, 128?",
        3: "Who wrote Hamlet?",
        4: "2 + 2 = ?",
        5: "Which of these rivers is the longest one?",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {k: f"{filler(k)}\n{text} {filler(k + 10)}" for k, text in items.items()}
    texts |= {
        6: f'{filler(6)} ("what is the capital of Spain") {filler(16)}',
        20: f"{filler(20)} who wrote Hamlet and 2 - 2 = ? {filler(30)}",
        21: f"{filler(21)} What comes next: 3, 9, 27, 81, 243, 729, 2187? {filler(31)}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in contaminations(docs, benchmark).collect())
    assert found == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 1)]
    assert sorted(r.doc_id for r in clean_documents(docs, benchmark).collect()) == [20, 21]


def test_long_quotations_are_found(spark):
    passage = filler(1, 800).split()
    numbers = [str(7 * i) for i in range(400)]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(numbers))], "item_id long, text string")
    parts = {1: passage[200:500], 2: numbers[100:200], 20: passage[200:220], 21: numbers[100:120]}
    docs = spark.createDataFrame([(k, f"{filler(k + 10)} {' '.join(part)} {filler(k + 40)}") for k, part in parts.items()], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contaminations(docs, benchmark).collect()) == [(1, 1), (2, 2)]


def test_empty_tables(spark, benchmark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert contaminations(docs.limit(0), benchmark).count() == 0
    assert contaminations(docs, benchmark.limit(0)).count() == 0 and clean_documents(docs, benchmark.limit(0)).count() == 1
