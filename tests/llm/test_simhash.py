"""SimHash groups against brute force, and components against a plain search."""

from __future__ import annotations

import random
import re

import xxhash

from loomnet.llm import simhash
from loomnet.llm.components import component_roots
from loomnet.llm.simhash import duplicate_groups, near_duplicates, without_near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest key reachable from each over links of two bits at most."""
    group = {}
    for start in sorted(prints):
        stack = [start] if start not in group else []
        while stack:
            here = stack.pop()
            group[here] = start
            stack += [k for k in prints if k not in group and k not in stack and (prints[k] ^ prints[here]).bit_count() <= 2]
    return group


def test_documents_against_brute_force(spark):
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: "\n \t", 3: "One", 4: "one two", 5: "One  TWO", 6: "ÉTÉ été a b"}
    for i in range(10, 60):
        texts[i] = " ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([5, 300])))
    for i in range(60, 160):
        words = (texts[rng.randrange(10, 60)]).split()
        words[rng.randrange(len(words))] = "Changed"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, id string")
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    group = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs.repartition(5)).collect()}
    assert got == {k: (f"{prints[k]:016x}", group[k]) for k in texts}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(group[r.doc_id] for r in kept.collect()) == sorted(set(group.values()))


def test_dense_groups_against_brute_force(spark, tmp_path):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = {i: rng.choice(seeds) ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(4))}) for i in range(700)}
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "id long, fingerprint long")
    found = {r.group_print % (1 << 64): r.component_id for r in duplicate_groups(rows, str(tmp_path)).collect()}
    assert {i: found.get(p, i) for i, p in prints.items()} == plain_groups(prints)


def test_components_of_a_long_chain_and_a_star(spark, tmp_path):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = component_roots(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(101, 161), 100), **dict.fromkeys(range(501, 560), 500)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and without_near_duplicates(docs).count() == 0


def test_texts_read_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "BYTES_AT_ONCE", 7)
    for text in ("", " ", "one", "one two", "a b c", " a  b c d ", "a longword " * 50, "x\ty\nz w\v" * 9):
        for width in (1, 3):
            whole = text.split()
            hashes = [xxhash.xxh64_intdigest(" ".join(whole[i : i + width]).encode(), 42) for i in range(max(1, len(whole) - width + 1))] if whole else []
            expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
            assert simhash.fingerprint(text.encode(), width) % (1 << 64) == expected
