"""Texts longer than the blocks in which operators read them, beside short ones."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomnet.llm.byte_pairs import decode_ids, encode_texts
from loomnet.llm.packing import tokenised_pieces
from loomnet.llm.quality import judge_documents
from loomnet.llm.repeats import without_repeats
from loomnet.llm.simhash import near_duplicates
from loomnet.llm.text import BLOCK_BYTES

from test_simhash import plain_fingerprint

# Made-up texts for the test: two long ones that differ in one word, and a short one.
LONG = " ".join(f"word{i * i % 99_991}" for i in range(600_000))
TEXTS = {1: LONG, 2: "a short text", 3: LONG.replace("word49 ", "other ", 1)}


@pytest.fixture(scope="module")
def docs(spark):
    assert len(LONG) > BLOCK_BYTES
    rows = [(i, t, "en", "s") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(1)


def test_words_and_fingerprints(docs):
    assert {r.doc_id: r.n_words for r in judge_documents(docs).collect()} == {1: 600_000, 2: 3, 3: 600_000}
    assert {r.doc_id: r.fingerprint for r in near_duplicates(docs).collect()} == {i: f"{plain_fingerprint(t):016x}" for i, t in TEXTS.items()}


def test_tokens(docs, tokenizer_file):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(docs, ranks), ranks).select("doc_id", F.crc32("decoded").alias("crc"))
    assert dict(decoded.collect()) == {i: zlib.crc32(t.encode()) for i, t in TEXTS.items()}
    pieces = tokenised_pieces(docs, tokenizer_file, 0, 2048).groupBy("doc_id").agg(F.sum("length")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert dict(pieces) == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in TEXTS.items()}


def test_repeats(docs):
    found = {r.doc.doc_id: (r.n_bytes, r.kept) for r in without_repeats(docs).collect()}
    # The words of a long text come back, except around the one that was changed.
    changed = TEXTS[3][: TEXTS[3].index("other") + 5].encode()
    assert found == {1: (len(LONG), b""), 2: (12, b"a short text"), 3: (len(TEXTS[3]), changed)}
