"""Token archive: documents as token ids in wavelet matrices, one compressed file image per shard.

A shard holds the ids of consecutive documents as bit planes, most significant bit first, with the
rows of every plane stably parted by the bit above.  Counting bits answers, without unpacking the
ids, which token stands at a place, how often a token occurs before a place, and where it occurs.

The archive is a Parquet folder with one row per shard, so any file system that Spark writes can
hold it: ``part`` (range of documents), ``part_start`` (ids before the shard within its part) and
``data``, the shard's file image: a fixed header, then the Zstandard-compressed document ids, document
lengths and bit planes.  Parts, and shards within a part, follow ascending ``doc_id``, nulls first;
rows with the same ``doc_id`` are ordered by the hash of their text.  A null or empty text holds the
end token alone.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomnet.llm.text import WordTokenizer, map_texts, text_blocks
from loomnet.session import work_dir

MAGIC = b"WMX1"
HEADER = struct.Struct("<4sBxxxQQQQQ")
ARCHIVE_SCHEMA = "part int, part_start long, n_docs long, n_tokens long, data binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class BitPlane:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, packed: np.ndarray, size: int):
        self.size = size
        self.packed = packed
        self.words = np.zeros(-(-size // 64) + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = size - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones before place ``i``."""
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Place of the ``k``-th one or zero, counted from 0."""
        before = self.ones_before if bit else np.arange(len(self.ones_before)) * 64 - self.ones_before
        word = np.searchsorted(before, k, side="right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen = np.cumsum(bits == bit, axis=1)
        return word * 64 + np.argmax(seen > (k - before[word])[:, None], axis=1)


class WaveletMatrix:
    """Token ids as bit planes with access, counting and occurrence lookup."""

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes = planes
        self.size = size

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[int, bytes]:
        """Number of planes, and the planes one after another, each padded to whole bytes."""
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            bit = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(bit, bitorder="little").tobytes())
            ids = np.concatenate([ids[np.flatnonzero(~bit)], ids[np.flatnonzero(bit)]])
        return levels, b"".join(planes)

    @classmethod
    def unpack(cls, levels: int, size: int, data: bytes) -> WaveletMatrix:
        rows = np.frombuffer(data, np.uint8).reshape(levels, -(-size // 8))
        return cls([BitPlane(row, size) for row in rows], size)

    def ids(self) -> np.ndarray:
        """All token ids in order."""
        out = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bit = plane.bits()
            above = np.empty_like(out)
            above[~bit] = out[: plane.zeros]
            above[bit] = out[plane.zeros :] | np.uint32(1 << level)
            out = above
        return out

    def access(self, places: np.ndarray) -> np.ndarray:
        """Token ids at the given places."""
        i, out = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for plane in self.planes:
            bit, ones = plane.at(i), plane.rank(i)
            i = np.where(bit, plane.zeros + ones, i - ones)
            out = out << np.uint32(1) | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        lo_hi = np.array([0, end])
        if token >> len(self.planes):
            return 0, 0
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(lo_hi)
            lo_hi = plane.zeros + ones if token >> level & 1 else lo_hi - ones
        return int(lo_hi[0]), int(lo_hi[1])

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end`` (default: in all)."""
        lo, hi = self._range(token, self.size if end is None else end)
        return hi - lo

    def occurrences(self, token: int) -> np.ndarray:
        """Places of a token, ascending."""
        places = np.arange(*self._range(token, self.size))
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            places = plane.select(places - plane.zeros * bit, bit) if len(places) else places
        return places


class Shard:
    """A shard's file image, taken apart: document ids, their lengths and the token matrix."""

    def __init__(self, data: bytes):
        magic, levels, docs, tokens, *sizes = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token archive shard")
        parts, at = [], HEADER.size
        for size in sizes:
            parts.append(zstandard.decompress(data[at : at + size]))
            at += size
        ids, lengths, planes = parts
        known = np.frombuffer(ids, np.uint8, docs).astype(bool)
        self.doc_ids = pa.array(np.frombuffer(ids, "<i8", docs, docs), mask=~known)
        self.lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
        self.tokens = WaveletMatrix.unpack(levels, tokens, planes)

    @staticmethod
    def write(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        levels, planes = WaveletMatrix.pack(ids)
        known = doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes()
        raw = [known + doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), planes]
        parts = [zstandard.compress(x, 1) for x in raw]
        return HEADER.pack(MAGIC, levels, len(doc_ids), len(ids), *map(len, parts)) + b"".join(parts)


def write_token_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Encode every text, end it with ``end_id`` and write the shards.

    A shard is closed once it holds ``shard_tokens`` ids; documents are never split.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, written = WordTokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        docs, lengths, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = Shard.write(pa.concat_arrays(docs), np.concatenate(lengths), np.concatenate(ids))
            row = {"part": [part], "part_start": [written], "n_docs": [sum(map(len, docs))], "n_tokens": [held], "data": [data]}
            return pa.RecordBatch.from_pydict(row, schema)

        for batch in batches:
            for rows, texts in text_blocks(batch, block_bytes=4 << 20):
                block, offsets = tokenizer.encode(texts)
                docs.append(rows.column("doc_id").cast(pa.int64()))
                lengths.append(np.diff(offsets) + 1)
                ids.append(np.insert(block, offsets[1:], end_id))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield close()
                    written += held
                    docs, lengths, ids, held = [], [], [], 0
        if docs:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("data", pa.binary())])
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    map_texts(ordered, shards, ARCHIVE_SCHEMA).write.parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the shards: place of its first id in the whole archive, length and checksum.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.  The sizes of the parts
    are summed first; there is one small row for each part, so that table is broadcast.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("data")):
                shard = Shard(data.as_py())
                ids, ends = memoryview(shard.tokens.ids()).cast("B"), np.cumsum(shard.lengths)
                begins = ends - shard.lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([shard.doc_ids, pa.array(begins + start), pa.array(shard.lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(parts), "part").select((F.col("before") + F.col("part_start")).alias("start"), "data")
    return placed.mapInArrow(documents, DOCUMENT_SCHEMA)


def archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token archive of ``documents`` and list its documents as read back from the files."""
    path = work_dir(spark, "token-archive")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_archive(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=1)
    return read_token_archive(spark, path)
