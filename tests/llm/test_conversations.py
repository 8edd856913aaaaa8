"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from loomnet.llm import conversations
from loomnet.llm.conversations import BLANK, DUPLICATE, GOOD, TRUNCATED, cheapest_edits, repair


def search(initials, faults):
    """The least (cost, initials) over all edits, found without weights or states."""
    sound = re.compile("(s?(ua)+)?")

    @cache
    def rest(at, out):
        ways = [(0, "")] if at == len(faults) and sound.fullmatch(out) else []
        tail = out[-1:]
        for role in "ua":
            if (role == "a") == (tail == "u") and len(out) < 2 * len(faults) + 4:
                cost, audit = rest(at, out + role)
                ways.append((cost + 3, "I" + audit))
        if at < len(faults):
            cost, audit = rest(at + 1, out)
            ways.append((cost + 4, "D" + audit))
            if faults[at] in (GOOD, TRUNCATED):
                extra = 3 * (faults[at] == TRUNCATED)
                for role, price, letter in (("u", 3, "R"), ("a", 3, "R"), (initials[at], 0, "K")):
                    if role == "s" and not out or role in "ua" and (role == "a") == (tail == "u"):
                        cost, audit = rest(at + 1, out + role)
                        ways.append((cost + price + extra, letter + audit))
        return min(ways, default=(10**6, ""))

    return rest(0, "")


@pytest.mark.parametrize("block", [1, 2, 32])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(300):
        n = rng.randrange(7)
        initials = "".join(rng.choice("sua?") for _ in range(n))
        faults = bytes(rng.choice([GOOD, GOOD, GOOD, TRUNCATED, BLANK, DUPLICATE]) for _ in range(n))
        assert cheapest_edits(initials, faults) == search(initials, faults), (initials, faults)


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 20_000 + "u", bytes(40_002)) == (3, "K" * 40_002 + "I")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repair(spark):
    # Made-up messages for the test.
    rows = [
        (1, 5, "assistant", "Fine."),
        (1, 1, "user", "How are you?"),
        (1, 1, "user", "How are you?"),
        (2, None, "system", "Be brief. \n"),
        (2, 3, "user", "And"),
        (3, 1, None, None),
        (4, 2, "tool", "x!"),
        (4, 4, "assistant", "y!"),
        (None, 1, "user", "Who?"),
        (None, 2, "assistant", "Me. "),
    ]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, verdict string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair(frame).collect()}
    assert found == {
        1: (3, 0, 1, 0, 1, 4, "KDK", sha("user:How are you?\nassistant:Fine.")),
        2: (0, 0, 0, 1, 0, 6, "KKI", sha("system:Be brief. \n\nuser:And\nassistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (1, 0, 0, 0, 1, 3, "RK", sha("user:x!\nassistant:y!")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?\nassistant:Me. ")),
    }


def test_empty_table(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
