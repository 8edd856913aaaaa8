"""Near-duplicate documents by SimHash fingerprints, found through an index of positional bytes.

A fingerprint has a bit for each bit of the hashes of a text's word shingles: one if most hashes have
it.  Two fingerprints that differ in at most two bits agree in at least six of their eight bytes.  The
index therefore files every different fingerprint under its bytes at six positions, for each choice of
six; only fingerprints that reach this number of matches meet, and their distance is then verified.
What can differ under one entry are two bytes, so an entry holds 65,536 fingerprints at most, however
large the table is.  Links inside an entry are reduced to a tree before they leave the task.

Equal fingerprints are grouped before the search, so any number of copies costs one index entry.  Null
and empty texts share the fingerprint zero; of a long text all shingles count, read some at a time.  Rows without an id get their group like others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.llm.components import component_roots
from loomnet.llm.text import map_texts, text_blocks
from loomnet.session import work_dir

BYTES = 8
BYTES_AT_ONCE = 1 << 19
BLANK = re.compile(rb"[ \t-\r]")


def votes(words: list[bytes], width: int, seed: int) -> np.ndarray:
    """For each of 64 bits, how many hashes of shingles of ``width`` words have it."""
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-width] + 1]).tolist()
    hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends[width - 1 :].tolist())])
    return np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, width: int, seed: int = 42) -> int:
    """Fingerprint of a text over its shingles of ``width`` words, repeats included.

    The words are read ``BYTES_AT_ONCE`` at a time, cut at white space.
    """
    ones, total, start, words = np.zeros(64, np.int64), 0, 0, []
    while start < len(text):
        blank = BLANK.search(text, start + BYTES_AT_ONCE)
        stop = blank.start() if blank else len(text)
        words += text[start:stop].split()
        start = stop
        if len(words) >= width:
            ones += votes(words, width, seed)
            total += len(words) - width + 1
            words = words[len(words) - width + 1 :]
    if not total and words:
        ones, total = votes(words, len(words), seed), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprinted(docs: DataFrame, kept: list[str], width: int = 3) -> DataFrame:
    """``doc``, a structure of the columns named in ``kept``, and the ``fingerprint`` of its text."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                lower = pc.ascii_lower(texts).cast(pa.large_binary())
                found = [fingerprint(x, width) for x in lower.to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(found, pa.int64())], names=["doc", "fingerprint"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), "text")
    return map_texts(rows, hash_texts, T.StructType([rows.schema["doc"], T.StructField("fingerprint", T.LongType())]))


def local_trees(entry: np.ndarray, prints: np.ndarray, free: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together the fingerprints of each index entry within ``distance`` bits.

    ``entry`` numbers the entries, ``free`` holds the bytes that are not part of an entry's key.
    """
    order = np.argsort(entry * 65536 + free, kind="stable")
    place = (entry * 65536 + free)[order]
    near, far = [], []
    for bits in range(1, distance + 1):
        for chosen in combinations(range(16), bits):
            other = place ^ sum(1 << b for b in chosen)
            at = np.minimum(np.searchsorted(place, other), len(place) - 1)
            found = np.flatnonzero((place[at] == other) & (other < place))
            near.append(at[found])
            far.append(found)
    near, far = np.concatenate(near), np.concatenate(far)
    root = np.arange(len(place))
    while True:
        least = np.minimum(root[near], root[far])
        following = root.copy()
        for ends in (near, far, root[near], root[far]):
            np.minimum.at(following, ends, least)
        following = following[following]
        if np.array_equal(following, root):
            break
        root = following
    tied = np.flatnonzero(root != np.arange(len(root)))
    return prints[order][tied], prints[order][root[tied]]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints within ``distance`` (1 or 2) bits."""
    choices = list(combinations(range(BYTES), BYTES - 2))
    masks = [sum(0xFF << 8 * p for p in choice) for choice in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = prints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "key"))
    spare = np.array([[p for p in range(BYTES) if p not in choice] for choice in choices], np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def trees(choice: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            entry = np.cumsum(np.concatenate([[0], (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])]))
            shared = np.bincount(entry)[entry] > 1
            low, high = (prints.view(np.uint64)[shared] >> (spare[choice[shared], i] * np.uint64(8)) & np.uint64(255) for i in (0, 1))
            a, b = local_trees(entry[shared], prints[shared], (high << np.uint64(8) | low).astype(np.int64), distance) if shared.any() else (prints[:0], prints[:0])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            columns = [np.concatenate([h, batch.column(c).to_numpy().astype(np.int64)]) for h, c in zip(held, ("choice", "key", "fingerprint"))]
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield trees(*(c[:cut] for c in columns))
            held = [c[cut:] for c in columns]
        if len(held[0]):
            yield trees(*held)

    return index.repartition("choice", "key").sortWithinPartitions("choice", "key").mapInArrow(link, "a long, b long")


def duplicate_groups(rows: DataFrame, path: str, distance: int = 2) -> DataFrame:
    """``group_print`` and ``component_id``, the smallest ``id`` of its group, for fingerprints that are not alone.

    ``rows`` has an ``id`` and a ``fingerprint``; ``path`` is a new folder for tables between the steps.
    """
    spark = rows.sparkSession
    rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    roots = component_roots(linked_fingerprints(prints, distance), f"{path}/links")
    known = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", "n", F.coalesce("root", "fingerprint").alias("root"))
    groups = known.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("size")).where("size > 1").withColumnRenamed("root", "group_root")
    known.join(groups, F.col("root") == F.col("group_root")).select(F.col("fingerprint").alias("group_print"), "component_id").write.parquet(f"{path}/groups")
    return spark.read.parquet(f"{path}/groups")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of every document."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "simhash")
    fingerprinted(docs, ["doc_id"], width).select("doc.doc_id", "fingerprint").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = duplicate_groups(rows.withColumnRenamed("doc_id", "id"), folder, distance)
    joined = rows.join(groups, F.col("fingerprint") == F.col("group_print"), "left")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group, with all its columns."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "simhash")
    numbered = fingerprinted(docs, docs.columns, width).withColumn("id", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = duplicate_groups(rows.select("id", "fingerprint"), folder, distance)
    return rows.join(groups, F.col("fingerprint") == F.col("group_print"), "left").where("component_id is null or component_id = id").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
