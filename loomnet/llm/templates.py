"""Benchmark decontamination that sees through changed numbers, names and units.

Texts are turned into templates: numbers, names (capitalised words inside a sentence; neighbours
count as one) and units (known words behind a number) become typed placeholders, other words lose
case and punctuation.  Windows of template words are looked up in a hash table of the benchmark's
windows.  Where they meet, the placeholders must also agree: the same value of the question must
stand for the same value in the document, nearly throughout.  A document is contaminated by an item
when it holds at least half of the item's windows in this way, or a quotation: ``LEAST_RUN`` successive
windows of an item, whatever its length.

The benchmark is read in blocks of bounded size, so that each block's table can be broadcast; every
document is held against every block, and documents are never moved.

Every item can be found, however short it is.  One shorter than a window is looked up by windows of
its own length.  One with fewer than two windows (a short one, or one made of numbers and names) is
also looked up by its words as they stand, without placeholders; below the width of a window it must
then be there as written, but for case and white space.  Null and empty texts match nothing.  Repeated
rows are treated alike, and columns other than those named are passed through or ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.text import map_texts, text_blocks, window_hashes, word_codes

NUMBER, NAME, UNIT = 1, 2, 3
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons ounce ounces pound pounds "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros degree degrees percent kmh mph meter meters metre metres"
).split()
LEAST_RUN = 32
MATCH_SCHEMA = "doc_id long, item_id long, matched_windows long, item_windows long"


class Templates(NamedTuple):
    """Template words of several texts; text ``i`` owns those from ``offsets[i]`` to ``offsets[i + 1]``."""

    words: np.ndarray  # hashes; placeholders have small numbers
    values: np.ndarray  # hashes of what stood there
    offsets: np.ndarray
    written: np.ndarray  # hashes of all words before any became a placeholder
    written_offsets: np.ndarray


def templates(texts: pa.Array) -> Templates:
    texts = pc.replace_substring_regex(texts, r"([0-9])([A-Za-z])", r"\1 \2")
    codes, words, offsets = word_codes(texts)
    cores = pc.utf8_trim(words, characters=punctuation + "«»„“”‘’…–—€£")
    lower = pc.utf8_lower(cores)
    worded = pc.greater(pc.binary_length(cores), 0)
    hashes = pd.util.hash_array(pc.if_else(worded, lower, words).to_numpy(zero_copy_only=False), categorize=False) | np.uint64(4)
    number = pc.match_substring_regex(cores, r"^[0-9][0-9.,:/]*$").to_numpy(zero_copy_only=False)
    unit = pc.is_in(lower, pa.array(UNITS, lower.type)).to_numpy(zero_copy_only=False)
    title = pc.and_(pc.utf8_is_title(cores), pc.greater(pc.utf8_length(cores), 1)).to_numpy(zero_copy_only=False)
    ends = pc.match_substring_regex(words, r"[.!?:][^\w]*$").to_numpy(zero_copy_only=False)
    written, written_offsets = hashes[codes], offsets
    filled = worded.to_numpy(zero_copy_only=False)[codes]
    offsets, codes = np.concatenate([[0], np.cumsum(filled)])[offsets], codes[filled]

    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    first = first[: len(codes)]

    def behind(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[False], flags[:-1]])[: len(flags)] & ~first

    kind = np.zeros(len(codes), np.uint64)
    kind[number[codes]] = NUMBER
    kind[unit[codes] & behind(number[codes])] = UNIT
    name = title[codes] & ~first & ~behind(ends[codes])
    kind[name] = NAME
    kept = ~(name & behind(name))
    values = hashes[codes]
    return Templates(np.where(kind > 0, kind, values)[kept], values[kept], np.concatenate([[0], np.cumsum(kept)])[offsets], written, written_offsets)


def inner_windows(words: np.ndarray, offsets: np.ndarray, width: int, least_plain: float = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every window of ``width`` words with ``least_plain`` plain ones at least."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    hashes = window_hashes(words, width)
    plain = np.concatenate([[0], np.cumsum(words > UNIT)])
    whole = np.flatnonzero((text[: len(hashes)] == text[width - 1 :]) & (plain[width:] - plain[:-width] >= least_plain)) if len(hashes) else np.zeros(0, np.int64)
    return hashes[whole], text[whole], whole - offsets[text[whole]]


def windows(found: Templates, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place of every window with enough plain words; a shorter text is one window."""
    sizes = np.diff(found.offsets)
    hashes, text, place = inner_windows(found.words, found.offsets, width, width / 2)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    short_hashes = [window_hashes(found.words[a:b], int(b - a))[0] for a, b in zip(found.offsets[short], found.offsets[short + 1])]
    return np.concatenate([hashes, np.array(short_hashes, np.uint64)]), np.concatenate([text, short]), np.concatenate([place, np.zeros(len(short), np.int64)])


def joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, text, place = (np.concatenate(arrays) for arrays in zip(*parts))
    return hashes, text, place


def lookup(table: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Every pair of a place in ``hashes`` and one in the sorted ``table`` that hold the same."""
    if len(table):
        begin = np.searchsorted(table, hashes, side="left")
        near = np.flatnonzero(table[np.minimum(begin, len(table) - 1)] == hashes)
        for i, a, b in zip(near.tolist(), begin[near].tolist(), np.searchsorted(table, hashes[near], side="right").tolist()):
            for j in range(a, b):
                yield i, j


def has_run(numbers: Collection[int], length: int) -> bool:
    """Whether ``length`` successive numbers are among ``numbers``, which are all different."""
    ordered = sorted(numbers)
    return any(last - first == length - 1 for first, last in zip(ordered, ordered[length - 1 :]))


def plain_writing(text: str) -> str:
    return " ".join(text.lower().split())


class Benchmark:
    """Windows of a block of benchmark items, ready for lookup."""

    def __init__(self, ids: list[int | None], texts: pa.Array, width: int):
        self.ids, self.width = ids, width
        self.templates = templates(texts)
        hashes, item, place = windows(self.templates, width)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.in_order = np.sort((item << 32) + place)
        self.n_windows = np.bincount(item, minlength=len(ids))
        sizes = np.diff(self.templates.offsets)
        plain = np.bincount(np.repeat(np.arange(len(ids)), sizes), self.templates.words > UNIT, len(ids))
        self.short_sizes = np.unique(sizes[(sizes < width) & (2 * plain >= width)]).tolist()
        self._index_writing(texts)

    def _index_writing(self, texts: pa.Array) -> None:
        """Windows of the words as they stand, for items with fewer than two windows of template words."""
        offsets = self.templates.written_offsets
        sizes = np.minimum(np.diff(offsets), self.width)
        sizes[self.n_windows > 1] = 0
        self.written_sizes = np.unique(sizes[sizes > 0]).tolist()
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for size in self.written_sizes:
            hashes, item, place = inner_windows(self.templates.written, offsets, size)
            own = sizes[item] == size
            parts.append((hashes[own], item[own], place[own]))
        hashes, item, place = joined(parts)
        order = np.argsort(hashes, kind="stable")
        self.written, self.written_item, self.written_place = hashes[order], item[order], place[order]
        self.n_written = np.bincount(item, minlength=len(self.ids))
        short = np.flatnonzero((sizes > 0) & (sizes < self.width)).tolist()
        self.writing = {i: plain_writing(texts[i].as_py()) for i in short}

    def _agree(self, found: Templates, at: int, item: int, places: list[int], shift: int) -> bool:
        """Whether nearly all placeholders under the windows stand for each other consistently."""
        begin = int(self.templates.offsets[item])
        size = int(self.templates.offsets[item + 1]) - begin
        covered = {q for p in places for q in range(p, min(p + self.width, size)) if self.templates.words[begin + q] <= UNIT}
        pairs = Counter((int(self.templates.values[begin + q]), int(found.values[at + shift + q])) for q in covered)
        best: list[dict[int, int]] = [defaultdict(int), defaultdict(int)]
        for pair, n in pairs.items():
            for side in (0, 1):
                best[side][pair[side]] = max(best[side][pair[side]], n)
        return all(4 * sum(side.values()) >= 3 * len(covered) for side in best)

    def search(self, texts: pa.Array, least_share: float, least_run: int = LEAST_RUN) -> list[tuple[int, int, int, int]]:
        """Text, item, windows found and windows of the item, for each contamination."""
        found = templates(texts)
        hashes, text, place = joined([windows(found, self.width), *(inner_windows(found.words, found.offsets, size, self.width / 2) for size in self.short_sizes)])
        groups: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, j in lookup(self.hashes, hashes):
            at = int(self.place[j])
            groups[int(text[i]), int(self.item[j])][int(place[i]) - at].append(at)
        out = {}
        for (row, item), shifts in groups.items():
            begin = int(found.offsets[row])
            agreed = [set(places) for shift, places in shifts.items() if self._agree(found, begin, item, places, shift)]
            matched = set().union(*agreed)
            total = int(self.n_windows[item])
            if matched and (len(matched) >= least_share * total or any(has_run(np.searchsorted(self.in_order, [(item << 32) + p for p in places]).tolist(), least_run) for places in agreed)):
                out[row, item] = len(matched), total
        for (row, item), matched in self._written_windows(found, texts).items():
            total = int(self.n_written[item])
            if len(matched) >= least_share * total or has_run(matched, least_run):
                out.setdefault((row, item), (len(matched), total))
        return [(*pair, *counts) for pair, counts in out.items()]

    def _written_windows(self, found: Templates, texts: pa.Array) -> dict[tuple[int, int], set[int]]:
        """For each text and item, the places of the item's windows of words as they stand that the text holds."""
        groups: dict[tuple[int, int], set[int]] = defaultdict(set)
        if self.written_sizes:
            hashes, text, _ = joined([inner_windows(found.written, found.written_offsets, size) for size in self.written_sizes])
            for i, j in lookup(self.written, hashes):
                groups[int(text[i]), int(self.written_item[j])].add(int(self.written_place[j]))
        rows = {row: plain_writing(texts[row].as_py()) for row in {row for row, item in groups if item in self.writing}}
        return {(row, item): matched for (row, item), matched in groups.items() if item not in self.writing or re.search(rf"(?<!\w){re.escape(self.writing[item])}(?!\w)", rows[row])}


def benchmark_blocks(benchmark: DataFrame, width: int, block_chars: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``block_chars`` characters, each read by itself."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_chars))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield Benchmark([r.item_id for r in part], pa.array([r.text for r in part], pa.large_string()), width)


def contaminations(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_share: float = 0.5, block_chars: int = 8_000_000) -> DataFrame:
    """A row for each document and benchmark item that it contains; clean documents have none."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in benchmark_blocks(benchmark, width, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in text_blocks(batch):
                    hits = shared.value.search(texts, least_share)
                    if hits:
                        row, item, matched, total = zip(*hits)
                        ids = rows.column("doc_id").cast(pa.int64()).take(pa.array(row))
                        items = pa.array([shared.value.ids[i] for i in item], pa.int64())
                        yield pa.RecordBatch.from_arrays([ids, items, pa.array(matched), pa.array(total)], names=["doc_id", "item_id", "matched_windows", "item_windows"])

        found = found.unionAll(map_texts(docs.select("doc_id", "text"), search, MATCH_SCHEMA))
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_share: float = 0.5, block_chars: int = 8_000_000) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for block in benchmark_blocks(benchmark, width, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in text_blocks(batch):
                    clean = np.ones(rows.num_rows, bool)
                    clean[[hit[0] for hit in shared.value.search(texts, least_share)]] = False
                    yield rows.filter(pa.array(clean))

        docs = map_texts(docs, keep, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items of ``benchmark`` stand in which of the ``documents``."""
    return contaminations(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
