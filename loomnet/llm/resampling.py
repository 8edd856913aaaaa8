"""Importance resampling: draw the documents whose words resemble those of a target collection.

Runs of one or more successive words are hashed into buckets.  A bucket's gain is the logarithm of how
much more frequent it is in the target than among all documents; a document's weight is the mean gain
of its runs.  Gumbel noise from a hash of its id turns the highest sums of weight and noise into a draw
without replacement, in which heavier documents are likelier.

The texts of a batch are joined with a sentinel between them, so one pass of a pattern finds all their
words.  A search of the words' places in the documents' offsets then masks runs that cross documents,
before the buckets are counted.  The texts are read twice, once for the counts and once for the
weights; between the passes lies one number for each bucket.

Null and empty texts have no runs and weight zero.  Texts of any length are read ``BYTES_AT_ONCE`` at a time.  Repeated rows count as often as they occur; rows with the same id get the same noise, and
rows without an id the noise of an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.text import map_texts, text_blocks, text_bytes
from loomnet.operators.batching import rank_in_order
from loomnet.session import work_dir

BUCKETS = 10_000
LONGEST_RUN = 2
SCALE = 1000  # gains, weights and noise are whole thousandths
SENTINEL = b"\xff"  # never occurs in UTF-8
WORD = re.compile(rb"[0-9a-z\x80-\xf7]+|\xff")
BETWEEN = re.compile(rb"[^0-9a-z\x80-\xf7]")
BYTES_AT_ONCE = 1 << 22


def hashed_runs(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Text number and bucket of each run of words, a run's words being joined by one space.

    The runs of one length come together, with this length.
    """
    data, offsets = text_bytes(texts)
    raw = data.tobytes().lower()
    joined = SENTINEL.join([raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
    start, text, tail = 0, 0, []
    while start < len(joined):
        cut = BETWEEN.search(joined, start + BYTES_AT_ONCE)
        stop = cut.start() if cut else len(joined)
        words = tail + WORD.findall(joined, start, stop)
        ends = np.array([i for i, word in enumerate(words) if word == SENTINEL], np.int64)
        owner = np.searchsorted(ends, np.arange(len(words)), side="right")
        owner[ends] = -1  # sentinels belong to no text
        sums = list(map(crc32, words))
        for length in range(1, longest + 1):
            if length > 1:
                sums = list(map(crc32, map(b" ".__add__, words[length - 1 :]), sums))
            first = max(0, len(tail) - length + 1)
            of = owner[first : len(sums)]
            within = (of == owner[first + length - 1 :]) & (of >= 0)
            yield text + of[within], np.array(sums[first:], np.int64)[within] % buckets, length
        tail = words[max(0, len(words) - longest + 1) :] if longest > 1 else []
        text += len(ends) - tail.count(SENTINEL)
        start = stop


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in text_blocks(batch):
                for _, found, _ in hashed_runs(texts, buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = map_texts(docs.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in sums:
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share in the target against its share in the source, with one added to all counts."""
    s, t, buckets = source.astype(float), target.astype(float), len(source)
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, number of words and of runs, and the mean gain of the runs, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                words, runs, total = np.zeros((3, len(texts)), np.int64)
                for owner, found, length in hashed_runs(texts, len(gain), longest):
                    counts = np.bincount(owner, minlength=len(texts))
                    runs += counts
                    words += counts if length == 1 else 0
                    total += np.bincount(owner, gain[found], len(texts)).astype(np.int64)
                columns = [pa.array(c) for c in (words, runs, total // np.maximum(1, runs))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> F.Column:
    """Gumbel noise from the first 32 bits of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, after the texts of ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3, ... by
    falling score among the drawn, null for the others.  Equal scores are ranked by ``doc_id``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "resampling")
    rows = weighted(docs, gains(bucket_counts(docs), bucket_counts(target)))
    rows.withColumn("score", F.col("weight") + noise(seed)).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    fit = F.col("n_words") >= least_words
    drawn = scores.where(fit).count() * percent // 100
    ranked = rank_in_order(scores.where(fit), [F.desc("score"), F.asc("doc_id")], f"{folder}/ranked")
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    out = ranked.withColumn("rank", rank).unionByName(scores.where(~fit).withColumn("rank", F.lit(None).cast("long")))
    return out.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of ``documents``, drawn to resemble the items of ``benchmark``."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, percent=25)
