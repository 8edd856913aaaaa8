"""Exact removal of long byte strings that occur more than once, by suffix sorting.

A string of ``length`` bytes is a repeat if it also starts anywhere else, in another text or the same
one; overlaps count.  Every byte covered by a repeat goes.  Texts never run into each other.

To compare only what can be equal, each start is filed under an anchor: the 64-byte piece with the
smallest hash in its string.  Equal strings have equal anchors.  Neighbouring starts with one anchor
form a run.  Runs with the same bytes are counted, not moved: all their strings are repeats.  Runs that
share an anchor but differ, as at the edges of a shared passage, are suffix-sorted together.  The
sorting has two stages: suffixes smaller than their successors are sorted directly, the others are
induced from them by a scan over the buckets of first bytes.  Then neighbours in this order with a
common prefix of ``length`` bytes are repeats.

Null texts count as empty.  Repeated rows and ids are no special case: equal texts lose all their
strings of ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.llm.text import map_texts, text_blocks, text_bytes
from loomnet.session import work_dir

ANCHOR_BYTES = 64
MULTIPLIER = 0x9E3779B97F4A7C15
SORTED_AT_ONCE = 1 << 18
RUN_SCHEMA = "text_key binary, start long, size long, anchor long, content binary, folded boolean"


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the anchor of every start, and of the piece at every place."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    powers, inverses = (np.cumprod(np.full(len(data), x, np.uint64)) for x in (MULTIPLIER, inverse))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    pieces = (sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverses[: len(data) - ANCHOR_BYTES + 1]
    pieces = (pieces ^ pieces >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    pieces ^= pieces >> np.uint64(32)
    width, least, reach = length - ANCHOR_BYTES + 1, pieces, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(data) - length + 1], least[width - reach :]), pieces


def runs_of(text: np.ndarray, length: int) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """Start, size, anchor and content hash of each run, and whether its anchor occurs in it twice."""
    if len(text) < length:
        return
    least, pieces = anchors(text, length)
    begins = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.concatenate([begins[1:], [len(least)]])
    raw, width = text.tobytes(), length - ANCHOR_BYTES
    for a, b, anchor, value in zip(begins.tolist(), ends.tolist(), least[begins].view(np.int64).tolist(), least[begins]):
        yield a, b - a, anchor, xxhash.xxh3_128_digest(raw[a : b - 1 + length]), bool(np.count_nonzero(pieces[a : b + width] == value) > 1)


def text_key() -> Column:
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def suffix_order(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The suffixes of at least ``length`` bytes, sorted by these bytes.

    Returns the texts joined, the end of the text that each place belongs to, and the order, in which
    a few shorter suffixes can stand too.  The end of a text is smaller than any byte.
    """
    joined = b"".join(texts)
    sizes = np.array([len(t) for t in texts if t], np.int64)
    stops = np.cumsum(sizes)
    end_of = np.repeat(stops.astype(np.int32), sizes)
    codes = np.frombuffer(joined, np.uint8).astype(np.int16)
    following = np.append(codes[1:], np.int16(-1))
    following[stops - 1] = -1
    places = np.arange(len(codes), dtype=np.int32)

    def next_of(flags: np.ndarray) -> np.ndarray:
        return np.minimum.accumulate(np.where(flags, places, np.int32(len(codes)))[::-1])[::-1]

    decided = next_of(following != codes)
    small = following[decided] > codes[decided]
    last = np.maximum(stops - length, stops - sizes)
    last_needed = np.minimum(next_of(small)[last], stops) if len(codes) else last
    needed = places <= np.repeat(last_needed, sizes)

    direct: list[list[int]] = [[] for _ in range(256)]
    seeds = np.flatnonzero(small & needed)
    for byte in np.unique(codes[seeds]).tolist():
        own = seeds[codes[seeds] == byte]
        direct[byte] = [i for _, i in sorted((joined[i : min(i + length, end)], i) for i, end in zip(own.tolist(), end_of[own].tolist()))]
    induced: list[list[int]] = [[] for _ in range(256)]
    for stop in stops[last_needed == stops].tolist():
        induced[joined[stop - 1]].append(stop - 1)
    first = np.zeros(len(codes), bool)
    first[stops - sizes] = True
    follows = (np.concatenate([[False], ~small[:-1]])[: len(codes)] & ~first).tobytes()
    order = []
    for byte in range(256):
        for bucket in (induced[byte], direct[byte]):
            for i in bucket:  # a bucket can grow while it is scanned
                if follows[i]:
                    induced[joined[i - 1]].append(i - 1)
            order.append(np.array(bucket, np.int64))
            bucket.clear()
    return joined, end_of, np.concatenate(order)


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """For each place in the joined texts, whether the string that starts there occurs twice."""
    joined, end_of, order = suffix_order(texts, length)
    full = order[end_of[order] - order >= length]
    places = full.tolist()
    same = np.fromiter((joined[i : i + length] == joined[j : j + length] for i, j in zip(places, places[1:])), bool, max(0, len(places) - 1))
    found = np.zeros(len(joined), bool)
    found[full[1:][same]] = True
    found[full[:-1][same]] = True
    return found


def repeated_spans(docs: DataFrame, length: int, path: str) -> DataFrame:
    """``span_key`` and ``spans`` (first start and number of starts) for every text with repeats.

    ``path`` is a new folder for tables between the steps.
    """
    spark = docs.sparkSession
    texts = docs.select(text_key().alias("text_key"), "text")

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                data, ends = text_bytes(block)
                found = [(i, *run) for i in range(len(block)) for run in runs_of(data[ends[i] : ends[i + 1]], length)]
                if found:
                    row, start, size, anchor, content, folded = zip(*found)
                    columns = [rows.column("text_key").take(pa.array(row)), pa.array(start), pa.array(size), pa.array(anchor), pa.array(content, pa.binary()), pa.array(folded)]
                    yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in RUN_SCHEMA.split(", ")])

    map_texts(texts, list_runs, RUN_SCHEMA).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("folded").alias("any_folded")).where("n > 1 or any_folded").select(F.col("anchor").alias("met")).write.parquet(f"{path}/met")
    runs.join(spark.read.parquet(f"{path}/met"), F.col("anchor") == F.col("met")).drop("met").write.parquet(f"{path}/candidates")
    runs = spark.read.parquet(f"{path}/candidates")
    place = F.struct("text_key", "start", "size")
    runs.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("place"), F.max("folded").alias("folded")).write.parquet(f"{path}/contents")
    contents = spark.read.parquet(f"{path}/contents")

    crowded = contents.groupBy("anchor").agg(F.count("*").alias("different"), F.max("folded").alias("any_folded")).where("different > 1 or any_folded").select(F.col("anchor").alias("crowd"))
    edges = contents.join(crowded, F.col("anchor") == F.col("crowd"))
    wanted = edges.groupBy(F.col("place.text_key").alias("wanted_key")).agg(F.collect_list(F.struct("anchor", "place.start", "place.size", (F.col("n") == 1).alias("open"))).alias("wanted"))
    cut = F.transform("wanted", lambda r: F.struct(r["anchor"].alias("anchor"), r["start"].alias("start"), r["open"].alias("open"), F.substring(F.col("text").cast("binary"), (r["start"] + 1).cast("int"), (r["size"] - 1 + length).cast("int")).alias("bytes")))
    pieces = texts.join(wanted, F.col("text_key") == F.col("wanted_key")).dropDuplicates(["text_key"]).select("text_key", F.explode(cut).alias("run")).select("text_key", "run.*")

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(rows: list[tuple]) -> pa.RecordBatch:
            found, at, out = repeated_starts([r[3] for r in rows], length), 0, []
            for key, start, open_run, data in rows:
                if open_run:
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], found[at : at + len(data)].view(np.int8), [0]])))
                    out += [(key, start + a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
                at += len(data)
            columns = list(zip(*out)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], names=["text_key", "start", "size"])

        held, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "text_key", "start", "open", "bytes"))):
                if anchor != last and size > SORTED_AT_ONCE:
                    yield spans(held)
                    held, size = [], 0
                held.append(tuple(row))
                size, last = size + len(row[3]), anchor
        if held:
            yield spans(held)

    partial = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort_runs, "text_key binary, start long, size long")
    several = contents.where("n > 1").select(F.col("anchor").alias("of"), F.col("content").alias("same"))
    whole = runs.join(several, (F.col("anchor") == F.col("of")) & (F.col("content") == F.col("same"))).select("text_key", "start", "size")
    spans = whole.unionAll(partial).distinct().groupBy(F.col("text_key").alias("span_key")).agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    spans.write.parquet(f"{path}/spans")
    return spark.read.parquet(f"{path}/spans")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc``, a structure of the document's columns, ``kept`` (its remaining bytes) and counts of what went."""
    spans = repeated_spans(docs, length, work_dir(docs.sparkSession, "repeats"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), text_key().alias("text_key"), "text")
    joined = rows.join(spans, F.col("text_key") == F.col("span_key"), "left").select("doc", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                kept, counts = [], []
                for text, spans in zip(texts.cast(pa.large_binary()).to_pylist(), rows.column("spans").to_pylist()):
                    parts, at, removed, n = [], 0, 0, 0
                    for span in spans or ():
                        begin, end = span["start"], span["start"] + span["size"] - 1 + length
                        if begin > at or not n:
                            parts.append(text[at:begin])
                            n += 1
                        removed += max(0, end - max(at, begin))
                        at = max(at, end)
                    kept.append(b"".join([*parts, text[at:]]))
                    counts.append((len(text), removed, n))
                columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(kept, pa.binary()), *columns], names=["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return map_texts(joined, cut, T.StructType([rows.schema["doc"], T.StructField("kept", T.BinaryType()), *counts]))


def trimmed_documents(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents with what remains of their texts; those of which nothing remains go.

    A character cut in half by a removed span is dropped with it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else x.decode("utf-8", "ignore") for x in batch.column("kept").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "kept"])

    rows = without_repeats(docs, length).where("n_removed < n_bytes or n_bytes = 0").select("doc", "kept")
    decoded = rows.mapInArrow(decode, T.StructType([rows.schema["doc"], T.StructField("kept", T.StringType())]))
    return decoded.select(*(F.col("kept").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each of the ``documents``, and the checksum of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
