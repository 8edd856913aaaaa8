"""Quality rules for documents, with thresholds that follow each language and source.

Every text is measured once: words, symbols, repeated lines, repeated word windows, capitals.  Two
base rules are fixed (too few words; too much of the text in repeated windows).  For the rest there
are no fixed cut-offs: documents that pass the base rules feed one quantile sketch per measure,
language and source, and a document is dropped when a measure lies far above what is usual where it
comes from.  A source with few rows in a language uses the merged sketch of that language.

Null texts count as empty and fail the base rule.  Null languages and sources form groups of their own.
Repeated rows are judged alike.  All columns of the input are kept by ``passing_documents``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomnet.llm.text import map_texts, text_blocks, text_bytes, window_hashes, word_codes
from loomnet.session import work_dir

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Measures with adaptive limits: one count over another, and the smallest spread each is given
#: (below it, differences between documents say nothing about quality).  Where most documents have no
#: symbols or repeated lines, the smallest spread decides; repeated words have a base rule.
MEASURES = {
    "chars_per_word": ("word_chars", "n_words", 0.15),
    "symbols_per_word": ("n_symbols", "n_words", 0.02),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.08),
    "capitals": ("n_capitals", "word_chars", 0.004),
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` from each offset to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _byte_flags(*groups: tuple[int, bytes]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for flag, members in groups:
        table[list(members)] |= flag
    return table


_SPACE, _SYMBOL, _CAPITAL, _CONTINUES = 1, 2, 4, 8
_FLAGS = _byte_flags((_SPACE, WHITE_SPACE), (_SYMBOL, SYMBOLS), (_CAPITAL, bytes(range(65, 91))), (_CONTINUES, bytes(range(0x80, 0xC0))))


def repeated_window_words(codes: np.ndarray, offsets: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """Per text, its words that lie in a window of ``width`` words which the text holds twice or more.

    Windows are compared by a 64-bit hash of their words and their text.
    """
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= width:
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        salted = codes.astype(np.uint64) + (text.astype(np.uint64) << np.uint64(32))
        windows = window_hashes(salted, width)
        n = len(windows)
        whole = np.flatnonzero(text[:n] == text[width - 1 :])
        order = whole[np.argsort(windows[whole], kind="stable")]
        same = windows[order[1:]] == windows[order[:-1]]
        repeated = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + width, -1)
    return _per_text(np.cumsum(covered[:-1]) > 0, offsets)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    codes, _, words = word_codes(texts)
    data, ends = text_bytes(texts)
    flags = _FLAGS[data]
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    worded = (pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0)[lines.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), np.diff(starts))[worded]
    different = np.unique(text * len(lines.dictionary) + lines.indices.to_numpy()[worded]) // max(1, len(lines.dictionary))
    n_lines = np.bincount(text, minlength=len(texts))
    return {
        "n_words": np.diff(words),
        "word_chars": _per_text(flags & (_SPACE | _CONTINUES) == 0, ends),
        "n_symbols": _per_text(flags & _SYMBOL > 0, ends),
        "n_dup_lines": n_lines - np.bincount(different, minlength=len(texts)),
        "n_repeat_words": repeated_window_words(codes, words),
        "n_lines": n_lines,
        "n_capitals": _per_text(flags & _CAPITAL > 0, ends),
    }


def measured(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The counts of every document, beside ``doc``: a structure of the columns named in ``kept``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                counts = measure_texts(texts)
                yield pa.RecordBatch.from_arrays([rows.column("doc"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], names=["doc", *COUNTS])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), "text")
    schema = T.StructType([rows.schema["doc"], *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return map_texts(rows, count, schema)


def measure(name: str) -> Column:
    above, below, _ = MEASURES[name]
    return F.col(above) / F.col(below)


def base_failed(min_words: int = 20, max_repeated_percent: int = 30) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def learn_limits(counts: DataFrame, min_rows: int = 200, spreads: float = 6.0) -> DataFrame:
    """Upper limit of every measure for each language and source.

    The limit lies ``spreads`` times the distance between the 5% quantile and the median above
    the median, so it holds even where over a third of a source is junk.  Groups of fewer than
    ``min_rows`` documents take the limits of their language.
    """
    rows = counts.where(~base_failed()).select(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), *(measure(name).alias(name) for name in MEASURES))
    groups = rows.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES)).withColumnRenamed("lang", "language")

    def limit(name: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= min_rows, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.05, 0.5))
        return (middle + spreads * F.greatest(middle - low, F.lit(least))).alias(f"max_{name}")

    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("language")))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(limit(name, least) for name, (_, _, least) in MEASURES.items()))


def judged(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed`` and ``kept``."""
    joined = counts.join(limits, F.col("doc.lang").eqNullSafe(F.col("of_lang")) & F.col("doc.source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.coalesce(measure(name) <= F.col(f"max_{name}"), F.lit(True))
    return joined.select("doc", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & usual).alias("kept"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: ``doc_id``, the counts, ``base_failed`` and ``kept``."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "quality")
    measured(docs, ["doc_id", "lang", "source"]).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    learn_limits(counts).write.parquet(f"{folder}/limits")
    return judged(counts, spark.read.parquet(f"{folder}/limits")).select("doc.doc_id", *COUNTS, "base_failed", "kept")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns.

    Texts are measured once for the limits and once for the verdict, which spares moving them.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "quality")
    learn_limits(measured(docs, ["lang", "source"])).write.parquet(f"{folder}/limits")
    verdicts = judged(measured(docs, docs.columns), spark.read.parquet(f"{folder}/limits"))
    return verdicts.where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for all ``documents``."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
