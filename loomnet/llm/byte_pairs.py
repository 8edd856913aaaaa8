"""Byte-level BPE: token ids of whole texts by a table of ranks, and texts from token ids.

A pattern splits a text into pieces, and each piece is encoded by itself: the neighbouring tokens that
together make the token of the lowest rank are merged until no pair makes a token.  All new pieces of
a group of texts are merged together.  An inverted index leads from each token to the places where a
pair makes it; merges are replayed in the order of their ranks, each at all its places, and only the
neighbours of a merged pair get new entries.  Pieces that were encoded before are looked up.

Null texts count as empty and have no ids.  Texts are cut for splitting where a single space must begin
a piece, so a text of any length needs little memory.  Repeated rows are encoded alike, and all other
columns pass through.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.llm.text import map_texts, text_blocks

# Contractions, letters, digits, other marks (each with a space before it), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = regex.compile(r"(?<=\S) (?=\S)")
SLICE = 1 << 20  # characters split at once
MOST_KEPT = 1_000_000  # pieces remembered by a process; beyond that the collection starts anew


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """Parts of a text of about ``size`` characters that split into the same pieces as the whole."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class BytePairs:
    """Encodes and decodes with the ranks in ``path``: lines of a base64 token and its rank, which is its id."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.gap = max(self.tokens) + 1  # stands between pieces and for merged tokens
        self.width = self.gap.bit_length()
        rank = self.ranks.get
        self.made = {
            rank(token[:i]) << self.width | rank(token[i:]): made
            for token, made in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        # By byte, where 256 is a gap: its own token, and the token that it makes with the next one (or -1).
        self.bytes = np.array([*(self.ranks[bytes([b])] for b in range(256)), self.gap])
        self.first = np.full((257, 257), -1)
        for token, made in self.ranks.items():
            if len(token) == 2:
                self.first[tuple(token)] = made
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, as little-endian unsigned 32-bit integers."""
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)  # a gap follows each piece
        codes = np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8).astype(np.int64)
        codes[0] = codes[ends] = 256
        first = self.first[codes[:-1], codes[1:]]
        at = np.flatnonzero(first >= 0)
        at = at[np.argsort(first[at], kind="stable")]
        waiting, begins = np.unique(first[at], return_index=True)
        waiting = waiting.tolist()
        places = dict(zip(waiting, (part.tolist() for part in np.split(at, begins[1:]))))
        ids, made, width, gap = self.bytes[codes].tolist(), self.made.get, self.width, self.gap
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        while waiting:
            token = heappop(waiting)
            found = places.pop(token)
            found.sort()
            rest = iter(found)
            for left in rest:
                right = after[left]
                if ids[left] == gap or made(ids[left] << width | ids[right]) != token:
                    continue  # a neighbour was merged before
                ids[left], ids[right] = token, gap
                following = after[left] = after[right]
                before[following] = left
                lowest = token
                previous = before[left]
                for place, new in ((previous, made(ids[previous] << width | token)), (left, made(token << width | ids[following]))):
                    if new is not None:
                        if new in places:
                            places[new].append(place)
                        else:
                            places[new] = [place]
                            heappush(waiting, new)
                        if new < lowest:
                            lowest = new
                if lowest < token:  # the new pair comes before the places left
                    places[token] = list(rest)
                    heappush(waiting, token)
        left_ids = np.array(ids)
        real = left_ids != gap
        flat, bounds = left_ids[real].astype("<u4").tobytes(), (4 * np.cumsum(real)[ends]).tolist()
        return [flat[a:b] for a, b in zip([0, *bounds], bounds)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.known) > MOST_KEPT:
            self.known = {}
        new = list(set(pieces) - self.known.keys())
        raw = [piece.encode() for piece in new]
        rest = [i for i, piece in enumerate(raw) if piece not in self.ranks]
        self.known.update((piece, self.ranks[b].to_bytes(4, "little")) for piece, b in zip(new, raw) if b in self.ranks)
        self.known.update(zip((new[i] for i in rest), self.merge([raw[i] for i in rest])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as little-endian unsigned 32-bit integers."""
        ids: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0

        def flush() -> None:
            self.learn(piece for _, pieces in held for piece in pieces)
            for row, pieces in held:
                ids[row].append(b"".join(map(self.known.__getitem__, pieces)))
            held.clear()

        for row, text in enumerate(texts):
            for part in slices(text):
                held.append((row, self.split(part)))
                size += len(part)
                if size > SLICE:
                    flush()
                    size = 0
        flush()
        return [b"".join(parts) for parts in ids]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def byte_pairs(path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The encoder of this process, which keeps the pieces it knows from one task to the next."""
    return BytePairs(path, pattern)


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, column: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``column`` in place of it: binary, four little-endian bytes for each id."""
    rest = [c for c in docs.columns if c not in (column, out)]
    rows = docs.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{column}`").alias(out))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file, pattern)
        for batch in batches:
            for part, texts in text_blocks(batch, out):
                ids = pa.array(pairs.encode(texts.to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=part.schema.names)

    return map_texts(rows, encode, T.StructType([*rows.schema.fields[:-1], T.StructField(out, T.BinaryType())]))


def decode_ids(rows: DataFrame, ranks_file: str, column: str = "ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the ids in ``column`` stand for; null ids stand for none."""
    rest = rows.drop(out)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file)
        for batch in batches:
            decoded = [pairs.decode(ids or b"") for ids in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, out])

    return map_texts(rest, decode, T.StructType([*rest.schema.fields, T.StructField(out, T.BinaryType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of the ids of every whole text of ``documents``, and checksum of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = decode_ids(encode_texts(docs, ranks), ranks)
    return rows.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
