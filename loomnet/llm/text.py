"""Words and token ids of Arrow text columns, computed a block of rows at a time.

A word is a run of bytes other than the six ASCII white-space characters.  Texts are split and
their words numbered inside Arrow, so per-word Python work is done once for each different word of
a block, not once for each occurrence.  Null texts count as empty.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BATCH_ROWS = 1000


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with batches of at most ``BATCH_ROWS`` rows, which bounds the memory of a task.

    The batch size is a setting of the session, so it also holds for what the session runs later.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()  # the process goes on to serve other tasks

    return rows.mapInArrow(run, schema)


def text_blocks(batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch with about ``block_bytes`` of text each (one row at least), with their texts."""
    texts = batch.column(column)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        # Arrow's conversion to lower case misreads texts whose bytes don't begin with the array's data.
        data, bounds = text_bytes(pc.fill_null(texts.slice(start, stop - start).cast(pa.large_string()), ""))
        yield batch.slice(start, stop - start), pa.LargeStringArray.from_buffers(stop - start, pa.py_buffer(bounds), pa.py_buffer(data))
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts (large strings without nulls), and where each begins (and the end)."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word as its number in the list of different words, that list, and where each text begins.

    The third array has one entry more than there are texts: text ``i`` owns the words from
    ``offsets[i]`` to ``offsets[i + 1]``.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.flatten()
    offsets = offsets - offsets[0]
    found = flat.dictionary_encode()
    codes = found.indices.to_numpy()
    empty = pc.index(found.dictionary, pa.scalar("", found.dictionary.type)).as_py()
    if empty >= 0:  # an empty text is split into one empty word
        real = codes != empty
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return codes, found.dictionary, offsets


def gather_runs(values: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """``values`` is cut into runs of ``lengths``; the picked runs, one after another."""
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
    return pa.LargeListArray.from_arrays(ends, pa.array(values)).take(pa.array(picks)).flatten().to_numpy()


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` successive 64-bit values; empty if there are fewer."""
    n = max(0, len(values) - width + 1)
    mixed = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    windows = np.zeros(n, np.uint64)
    for j in range(width if n else 0):
        windows = (windows ^ mixed[j : j + n]) * np.uint64(0xBF58476D1CE4E5B9)
        windows ^= windows >> np.uint64(31)
    return windows


class WordTokenizer:
    """Token ids of whole texts with a tokenizer that splits at white space and drops it.

    The ids of a text are then those of its words, so every different word is encoded once and kept.
    A word of Latin letters goes straight to the vocabulary model in lower case, and the punctuation
    behind it is encoded apart; this shortcut is used only if it gives the tokenizer's own ids for a
    few probes.  At most ``max_words`` words are kept; when there are more, the collection starts anew.
    """

    PROBES = ("The", "stations,", "Étés.", "ñandú!?", "größer,", "unbelievably")

    def __init__(self, path: str, max_words: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x250) if chr(c).isalpha()}
        self.direct = all(self._letters(p.rstrip(punctuation).lower()) + self._full(p.lstrip(ascii_letters + "Éésñúöß")) == self._full(p) for p in self.PROBES)

    def _full(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _letters(self, core: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(core if core.isascii() else core.translate(self.letters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _new(self, word: str) -> bytes:
        core = word.rstrip(punctuation)
        lower = core.lower()
        if not (self.direct and lower.isalpha() and (lower.isascii() or max(lower) < "ɐ")):
            found = self.known[word] = self._full(word)
            return found
        found = self.known.get(lower)
        if found is None:
            found = self.known[lower] = self._letters(lower)
        if len(core) < len(word):
            tail = word[len(core) :]
            marks = self.known.get(tail)
            if marks is None:
                marks = self.known[tail] = self._full(tail)
            found += marks
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and where each text begins (and the end)."""
        codes, words, offsets = word_codes(texts)
        if len(self.known) > self.max_words:
            self.known = {"": b""}
        known, new = self.known.get, self._new
        ids = [new(w) if (found := known(w)) is None else found for w in words.to_numpy(zero_copy_only=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        return gather_runs(flat, lengths, codes), np.concatenate([[0], np.cumsum(lengths[codes])])[offsets]
