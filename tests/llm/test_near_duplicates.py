"""SimHash fingerprints and groups against plain re-computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from corvina.llm import near_duplicates as nd
from corvina.llm.components import connected_components
from corvina.llm.simhash import simhash


def plain_simhash(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    left, out = dict(prints), {}
    while left:
        walk, seen = [left.popitem()], []
        while walk:
            i, x = walk.pop()
            seen.append(i)
            near = [j for j, y in left.items() if (x ^ y).bit_count() <= max_bits]
            walk += [(j, left.pop(j)) for j in near]
        out |= dict.fromkeys(seen, min(seen))
    return out


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "One two three", "a b c d", "a b c d e A\xa0B É é",
                                  "x " * 300, "mixed\x0bwhite\x0cspace\r\nhere and there"])
def test_fingerprint(text):
    assert simhash(text) % 2**64 == plain_simhash(text)


def test_groups_match_brute_force(spark, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(120):
        base = [rng.choice(words) for _ in range(rng.choice([1, 5, 60, 300]))]
        for copy in range(rng.choice([1, 1, 4])):
            text = list(base)
            if copy and len(text) > 5:
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, rows[0][1]), (1003, "long " * 20000)]
    want = plain_components({i: plain_simhash(t) for i, t in rows})
    extra = documents(rows).withColumnsRenamed({"lang": "bits", "source": "component_id"})
    got = {r.doc_id: r for r in nd.simhash_groups(extra).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.fingerprint == f"{plain_simhash(dict(rows)[i]):016x}" for i, r in got.items())
    assert got[1000].fingerprint == "0" * 16


def test_large_buckets_give_the_same_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(0, 2**63))
    near = [centre ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 9), replace=False)) for _ in range(300)]
    prints = {i: x for i, x in enumerate({*near, *map(int, rng.integers(0, 2**63, 200))})}
    want = plain_components(prints)
    monkeypatch.setattr(nd, "PART_ROWS", 20)
    distinct = spark.createDataFrame([(x, i) for i, x in prints.items()], "bits long, first_id long")
    found = {r.node: r.component for r in connected_components(nd.simhash_links(distinct)).collect()}
    assert {i: found.get(i, i) for i in prints} == want


def test_empty_and_repeated_rows(spark, documents):
    assert nd.simhash_groups(documents([])).collect() == []
    rows = nd.simhash_groups(documents([(7, "same text"), (7, "same text"), (None, "same text"), (None, "other")]))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 501), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}
