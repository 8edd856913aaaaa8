"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms (words in lower case without punctuation, hashed to a fixed number
of buckets).  The score adds a weight for each term and the products of learned factors for each pair
of terms, so that a pair can count for more, or less, than its words alone.

The model is fitted in one task on at most ``max_rows`` labelled documents, chosen by the hash of
their id; terms of fewer than ``min_documents`` of them get no weight.  Every document is then scored
over its whole text in one pass, however long it is.  Null and empty texts get the model's base score.  Labels that are
null are not learned from; a document with several labels is learned with each.  Repeated rows are
scored alike, and other columns of the input are ignored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.text import map_texts, text_blocks, word_codes

BUCKETS = 1 << 24


def term_sets(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and term, each once, by text; terms are places in ``known``, or buckets."""
    codes, words, offsets = word_codes(texts)
    cores = pc.utf8_lower(pc.utf8_trim(words, characters=punctuation))
    buckets = (pd.util.hash_array(cores.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(BUCKETS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if known is not None:
        place = np.searchsorted(known, buckets)
        found = (known[np.minimum(place, len(known) - 1)] == buckets) if len(known) else np.zeros(len(buckets), bool)
        kept = found[codes]
        text, buckets, codes = text[kept], place, codes[kept]
    pairs = np.unique(text * BUCKETS + buckets[codes])
    return pairs // BUCKETS, pairs % BUCKETS


class FactorizationMachine:
    """Logistic model with a weight and a vector of factors for each term."""

    def __init__(self, terms: np.ndarray, base: float, table: np.ndarray):
        self.terms, self.base, self.table = terms, base, table

    def margins(self, row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sums of its terms' factors."""
        values = self.table[term]
        sums = np.stack([np.bincount(row, values[:, f], rows) for f in range(values.shape[1])], axis=1)
        squares = np.bincount(row, (values[:, 1:] ** 2).sum(axis=1), rows)
        return self.base + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums[:, 1:]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive class for each text."""
        margin, _ = self.margins(*term_sets(texts, self.terms), len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    @classmethod
    def fit(cls, row: np.ndarray, bucket: np.ndarray, labels: np.ndarray, min_documents: int, factors: int = 4, epochs: int = 15, batch: int = 256, rate: float = 0.1, sparsity: float = 2e-3, decay: float = 1e-3, factor_scale: float = 0.3, weight_of_ones: float = 5.0, seed: int = 7) -> FactorizationMachine:
        """Adaptive gradient steps over shuffled batches.

        A term's weight is scaled by its log odds ratio between the classes, so that telling terms are
        learned first.
        ``sparsity`` pulls weights of uninformative terms to exactly zero, so that long texts don't
        gather noise; ``decay`` shrinks the factors.  Missing a rare positive row costs
        ``weight_of_ones`` times as much as a false alarm.
        """
        terms, term, seen = np.unique(bucket, return_inverse=True, return_counts=True)
        kept = seen >= min_documents
        row, term, terms = row[kept[term]], (np.cumsum(kept) - 1)[term[kept[term]]], terms[kept]
        rng, n = np.random.default_rng(seed), len(labels)
        rate_of_ones = (labels.sum() + 0.5) / (n + 1)
        table = np.concatenate([np.zeros((len(terms), 1)), rng.normal(0, 0.01, (len(terms), factors))], axis=1)
        with_one = np.bincount(term, labels[row], len(terms))
        odds = np.log((with_one + 1) / (labels.sum() + 2)) - np.log((seen[kept] - with_one + 1) / (n - labels.sum() + 2))
        scale = np.concatenate([np.abs(odds)[:, None], np.full((len(terms), factors), factor_scale)], axis=1)
        model = cls(terms, float(np.log(rate_of_ones / (1 - rate_of_ones))), table * scale)
        speed, base_speed = np.full_like(table, 1e-2), 1e-2
        starts = np.searchsorted(row, np.arange(n + 1))
        for _ in range(epochs if n else 0):
            order = rng.permutation(n)
            for begin in range(0, n, batch):
                picked = order[begin : begin + batch]
                sizes = starts[picked + 1] - starts[picked]
                at = np.repeat(starts[picked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                own, active = np.repeat(np.arange(len(picked)), sizes), term[at]
                margin, sums = model.margins(own, active, len(picked))
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[picked]) * np.where(labels[picked] == 1, weight_of_ones, 1) / len(picked)
                used, local = np.unique(active, return_inverse=True)
                share = np.concatenate([np.ones((len(own), 1)), sums[own] - model.table[active, 1:]], axis=1) * error[own, None] * scale[active]
                step = np.stack([np.bincount(local, share[:, f], len(used)) for f in range(factors + 1)], axis=1)
                step[:, 1:] += decay * table[used, 1:]
                speed[used] += step**2
                pace = rate / np.sqrt(speed[used])
                table[used] -= pace * step
                table[used, 0] = np.sign(table[used, 0]) * np.maximum(np.abs(table[used, 0]) - pace[:, 0] * sparsity, 0)
                model.table[used] = table[used] * scale[used]
                base_speed += error.sum() ** 2
                model.base -= rate * error.sum() / np.sqrt(base_speed)
        return model

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, terms=self.terms, base=self.base, table=self.table)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FactorizationMachine:
        parts = np.load(io.BytesIO(data))
        return cls(parts["terms"], float(parts["base"]), parts["table"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_documents: int = 4) -> FactorizationMachine:
    """Fit the model to labelled documents (``doc_id``, ``toxic``).

    The sample has ``max_rows`` ids at most, so it is broadcast and texts stay where they are.
    """
    sample = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("of"), F.col("toxic").cast("double").alias("label"))
    sample = sample.orderBy(F.xxhash64("of"), "label").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("of")).select("text", "label")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(batch):
                row, bucket = term_sets(texts)
                ends = np.searchsorted(row, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket))], names=["label", "terms"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, sizes, buckets = [], [], []
        for batch in batches:
            labels.append(batch.column("label").to_numpy())
            sizes.append(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
            buckets.append(batch.column("terms").flatten().to_numpy())
        row = np.repeat(np.arange(sum(map(len, sizes))), np.concatenate([[], *sizes]).astype(np.int64))
        model = FactorizationMachine.fit(row, np.concatenate([np.zeros(0, np.int64), *buckets]), np.concatenate([[], *labels]), min_documents)
        yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()], pa.binary())], names=["model"])

    found = map_texts(rows, terms, "label double, terms array<long>")
    fitted = found.repartition(1).sortWithinPartitions(F.hash("terms"), "label").mapInArrow(fit, "model binary").first()
    if fitted is None:  # no labelled document: every text gets the same score
        return FactorizationMachine.fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), min_documents)
    return FactorizationMachine.from_bytes(fitted["model"])


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(shared.value.scores(texts))], names=["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double")


def in_fold(folds: int) -> Column:
    """Whether a document belongs to the fold that is kept from learning; missing ids do."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; every fifth is held out from the labels learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold(5)))
    return score_toxicity(docs, model).select("doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
