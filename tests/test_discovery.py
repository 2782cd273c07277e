"""Posts taken apart, products bought together and nearest neighbours, against plain Python."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corvina.operators.baskets import bought_together
from corvina.operators.posts import parse_posts


def test_posts_are_taken_apart(spark):
    # Made-up posts.
    posts = {
        "full": ("FROM: \t a@b \nsubject:x: y\nSubject: later\nX-1: z\n\nhello\n> quoted\n\n-- \nno end\n-- \nme\n",
                 ("a@b", "x: y", None, "hello\n\n-- \nno end")),
        "plain": ("no header here\nFrom: x\n\n >kept\n--\n", (None, None, None, "no header here\nFrom: x\n\n >kept\n--")),
        "only header": ("Organization:\nSubject: s", (None, "s", "", "")),
        "empty": ("", (None, None, None, "")), "null": (None, (None, None, None, "")), "newline": ("\n\n", (None, None, None, "\n")),
        "gap first": ("\nFrom: x", (None, None, None, "\nFrom: x")),
    }
    table = spark.createDataFrame([(path, content) for path, (content, _) in posts.items()], "path string, content string")
    assert {r.path: tuple(r)[1:] for r in parse_posts(table).collect()} == {path: want for path, (_, want) in posts.items()}


def _rules(purchases, need):
    buyers = defaultdict(set)
    for buyer, product in purchases:
        buyers[product].add(buyer)
    total, rules = len({b for b, _ in purchases}), {}
    for size in range(2, len(buyers) + 1):
        for items in itertools.combinations(sorted(buyers), size):
            held = set.intersection(*(buyers[i] for i in items))
            for also in items if len(held) >= need else ():
                bought = tuple(i for i in items if i != also)
                had = len(set.intersection(*(buyers[i] for i in bought)))
                if 2 * len(held) >= had:
                    rules[bought, also] = (len(held), len(held) / had, len(held) / had / (len(buyers[also]) / total))
    return rules


@pytest.mark.parametrize("n,need", [(60, 10), (1000, 20), (5, 10)])
def test_products_bought_together_equal_brute_force(spark, n, need):
    rng = random.Random(n)
    purchases = [(f"b{b}", p) for b in range(n) for p in rng.choices("abcdefg", [9, 8, 7, 3, 2, 1, .1], k=rng.randint(1, 6))]
    purchases += [("b0", p) for p in "aabbccdd"]
    table = spark.createDataFrame(purchases, "buyer string, product string")
    got = {(tuple(r.bought), r.also): (r.buyers, r.confidence, r.lift) for r in bought_together(table).collect()}
    want = _rules(purchases, need)
    assert got.keys() == want.keys() and (want or n == 5)
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    assert bought_together(table.limit(0)).collect() == []
