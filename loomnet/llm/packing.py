"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

Documents are range-sorted by length.  The longest unplaced length then looks for its successor among
the gaps, the smallest gap that holds it.  All its documents and all gaps of that size are matched at
once: the document of rank k gets the gap of rank k, so no two meet.  The gaps shrink, and the
next round begins; where no gap is large enough, sequences are opened.

Documents of one length are interchangeable, and so are gaps of one size.  A round thus moves whole
runs of ranks, and the table of runs depends on the capacity, not on the number of documents.  Only
the counts per length and these runs reach the driver; documents stay in the cluster and find their
place from their rank.

A null or empty text is a document of the end token alone.  Rows with a repeated or missing
``doc_id`` are packed like any other.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.llm.text import WordTokenizer, map_texts, text_blocks
from loomnet.session import work_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Length and checksum of every document's ids, cut where a document exceeds the capacity."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)
        for batch in batches:
            for rows, texts in text_blocks(batch):
                ids, offsets = tokenizer.encode(texts)
                ids = memoryview(np.insert(ids, offsets[1:], end_id).astype("<u4")).cast("B")
                begins = offsets + np.arange(len(offsets))
                sizes = np.diff(begins)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = begins[row] + start
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                doc_ids = rows.column("doc_id").cast(pa.int64()).take(pa.array(row))
                columns = [doc_ids, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs.select("doc_id", "text"), pieces, PIECE_SCHEMA)


def match_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` documents of each length, longest first.

    Rows: rank of the first document of a run (over all documents by falling length), its first
    sequence, and the offset in it.  Document ``rank + i`` of a run goes to sequence ``first + i``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    open_gaps = np.zeros(capacity + 1, bool)
    runs, rank, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = length + int(np.argmax(open_gaps[length:]))
            if open_gaps[gap]:
                first, size = gaps[gap].pop()
                open_gaps[gap] = bool(gaps[gap])
            else:
                gap, first, size = capacity, sequences, -(-left // (capacity // length))
                sequences += size
            deep = gap // length
            used = min(size, -(-left // deep))
            rests = [(gap, first + used, size - used)]
            for layer in range(deep):
                placed = min(used, left)
                if placed:
                    runs.append((rank, first, capacity - gap + layer * length))
                rests.append((gap - layer * length, first + placed, used - placed))
                rank, left, used = rank + placed, left - placed, placed
            rests.append((gap - deep * length, first, used))
            for rest, begin, size in rests:
                if size and rest:
                    gaps[rest].append((begin, size))
                    open_gaps[rest] = True
    return np.array(runs, np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int, path: str) -> DataFrame:
    """Give every row of ``pieces`` (column ``length``, 1 to ``capacity``) a sequence and an offset.

    ``path`` is a new folder for the range-sorted rows.
    """
    spark = pieces.sparkSession
    tie = F.xxhash64(*pieces.columns)
    ordered = pieces.withColumn("tie", tie).repartitionByRange(F.desc("length"), "tie").sortWithinPartitions(F.desc("length"), "tie")
    place = F.monotonically_increasing_id()
    ordered.drop("tie").select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("row")).write.parquet(path)
    ordered = spark.read.parquet(path)
    counts = {r.length: r.n for r in ordered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(match_runs(counts, capacity))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = ordered.join(F.broadcast(parts), "part").select(*pieces.columns, (F.col("before") + F.col("row")).alias("rank"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_rank, first_sequence, offset = runs.value.T
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(first_rank, rank, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(first_sequence[run] + rank - first_rank[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(assign, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and pack them; one row per piece.

    Only documents longer than the capacity are cut.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "packing")
    tokenised_pieces(docs, tokenizer_file, end_id, capacity).write.parquet(f"{folder}/pieces")
    return pack(spark.read.parquet(f"{folder}/pieces"), capacity, f"{folder}/ordered")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
