"""Repair of conversations: the cheapest edits that let user and assistant take turns.

A sound conversation is empty, or an optional system message before pairs of a user and an assistant
message.  A message can be kept, get the other speaker's role or be deleted, and an empty message can be
inserted anywhere.  Blank messages and duplicates have to go; a message that breaks off stays at a price.

Every way to repair the messages from some place on has a weight, one big integer: the high digits hold
its cost, the low ones the initials of its edits, first edit first, padded with zeros at the end.  So the
smallest integer is the cheapest repair and, among equals, the one whose initials sort first.  Weights
are found from the last message back, and the best path is read off their digits.

Conversations can be long, so none is gathered.  Spark sorts narrow rows, in which a digest stands for
the text, to find faults; a task keeps two bytes for each message of one conversation.  The low digits
cover ``BLOCK`` messages, behind which the rank of what follows stands for its edits.  The repaired text
is hashed while the sorted messages pass by.

Messages of one turn are taken by role and digest.  Null turns come first; null roles and texts count as
one space.  Messages without a ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomnet.llm.text import map_texts

BLANKS = " \t\n\v\f\r"
STOPS = (".", "!", "?")
REROLE, DELETE, INSERT, BREAKS_OFF = 3, 4, 3, 3  # costs; keeping is free
DIGITS = {letter: digit for digit, letter in enumerate("DIKR", 1)}  # in ASCII order
LETTERS = {digit: letter for letter, digit in DIGITS.items()}
SPEAKERS = {"u": "user", "a": "assistant"}
# The state is the last speaker's initial, "" at the start.  Who comes next, besides an opening system message:
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
MISSING = {"": 0, "s": 2, "u": 1, "a": 0}  # messages to insert before a conversation may end
GOOD, TRUNCATED, BLANK, DUPLICATE = range(4)

BLOCK = 32
WIDTH = 3 * (3 * BLOCK + 1)  # bits of the low digits: up to two insertions before each message, then a rank
LOW = (1 << WIDTH) - 1
TOP = WIDTH - 3

VERDICT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIR_SCHEMA = f"{VERDICT_SCHEMA}, repaired_sha256 string"


def before(letter: str, cost: int, rest: int) -> int:
    """Weight of an edit followed by the edits of weight ``rest``."""
    return (rest >> WIDTH) + cost << WIDTH | DIGITS[letter] << TOP | (rest & LOW) >> 3


def with_insertions(weights: dict[str, int]) -> dict[str, int]:
    """Weights when up to two messages may be inserted first."""
    for _ in range(2):
        weights = {state: min(weight, before("I", INSERT, weights[NEXT[state]])) for state, weight in weights.items()}
    return weights


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and initials of the best repair of messages, given their roles' initials and faults."""
    weights = dict.fromkeys(NEXT, 0)
    for state, missing in MISSING.items():
        for _ in range(missing):
            weights[state] = before("I", INSERT, weights[state])
    blocks = []
    for end in range(len(faults), 0, -BLOCK):
        start = max(0, end - BLOCK)
        order = sorted({weight & LOW for weight in weights.values()})
        weights = {state: weight >> WIDTH << WIDTH | order.index(weight & LOW) + 1 << TOP for state, weight in weights.items()}
        for role, fault in zip(initials[start:end][::-1], faults[start:end][::-1]):
            price = BREAKS_OFF if fault == TRUNCATED else 0
            found = {}
            for state, following in NEXT.items():
                ways = [before("D", DELETE, weights[state])]
                if fault in (GOOD, TRUNCATED):
                    ways.append(before("R", REROLE + price, weights[following]))
                    if role == following or role == "s" and not state:
                        ways.append(before("K", price, weights[role]))
                found[state] = min(ways)
            weights = with_insertions(found)
        blocks.append((start, end, weights))
    state, audit = "", []
    for at, end, found in reversed(blocks):
        digits, place = found[state], TOP
        while at < end:
            letter = LETTERS[digits >> place & 7]
            audit.append(letter)
            place -= 3
            state = after(state, letter, initials[at])
            at += letter != "I"
    return weights[""] >> WIDTH, "".join(audit) + "I" * MISSING[state]


def after(state: str, letter: str, role: str) -> str:
    """The state after an edit; ``role`` is the initial of the message at hand."""
    return state if letter == "D" else role if letter == "K" else NEXT[state]


def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its rows, which are read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def written(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches, the first column of which may hold nulls."""
    names, types = zip(*(field.split() for field in schema.split(", ")))
    kinds = {"long": pa.int64(), "string": pa.string()}
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], names=names)


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of every conversation, from its sorted turns, initials and faults."""

    def verdicts() -> Iterator[tuple]:
        for conv_id, rows in stream(batches):
            initials, faults, turns, first, last = [], bytearray(), 0, None, None
            for _, turn, initial, fault in rows:
                initials.append(initial)
                faults.append(fault)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            roles = "".join(initials)
            illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
            gaps = last - first + 1 - turns if turns else 0
            yield conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(roles, bytes(faults))

    return written(verdicts(), VERDICT_SCHEMA)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The verdict, which comes before a conversation's sorted messages, with the hash of the repaired text."""

    def repaired() -> Iterator[tuple]:
        for _, rows in stream(batches):
            verdict = tuple(next(rows)[3].values())
            digest, state, between = hashlib.sha256(), "", ""
            for letter in verdict[-1]:
                role, text = ("", "") if letter == "I" else next(rows)[1:3]
                state = after(state, letter, role[:1])
                if letter != "D":
                    digest.update(f"{between}{role if letter == 'K' else SPEAKERS[state]}:{text}".encode())
                    between = "\n"
            yield *verdict, digest.hexdigest()

    return written(repaired(), REPAIR_SCHEMA)


def repair(messages: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text of every conversation in ``conv_id, turn, role, text``.

    Returns the gaps in its turns, its blank, duplicate and truncated messages (the first of these that
    holds), its neighbours that may not follow each other, the cost and initials of the edits, and the
    SHA-256 of the repaired ``role:text`` lines.
    """

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(" "))

    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role").alias("role"), filled("text").alias("text"))
    key = F.unhex(F.md5("text")).alias("key")
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("end")
    narrow = rows.select("conv_id", "turn", "role", key, end).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("turn"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("end").isin(*STOPS), TRUNCATED).otherwise(GOOD)
    judged = narrow.withColumn("copy", copies).withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "key", "fault")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    verdicts = judged.select("conv_id", "turn", initial.alias("initial"), "fault").mapInArrow(judge, VERDICT_SCHEMA)

    led = verdicts.select("conv_id", F.struct(*verdicts.columns).alias("verdict"))
    both = led.unionByName(rows.withColumn("key", key), allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.isnull("verdict"), "turn", "role", "key")
    return map_texts(ordered.select("conv_id", "role", "text", "verdict"), apply_edits, REPAIR_SCHEMA)
