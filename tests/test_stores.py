"""Stored indexes, summaries, histories and layouts: right results, repeated and resumed runs, plans that read little."""

from __future__ import annotations

import datetime as dt
import random
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corvina.operators import listeners, rating_store, word_index
from corvina.operators.history import RowHistory
from corvina.operators.samples import sample_per_group
from corvina.plans import records
from corvina.session import scratch_path


@pytest.fixture(scope="module")
def posts():
    rng = random.Random(5)
    words = ["the", "The", "ice", "ice2", "a_b", "é", ".", "\n", "\n\n", "stone"]
    return {f"/p/{i}": " ".join(rng.choices(words, k=rng.randint(0, 60))) for i in range(40)} | {"/p/empty": ""}


def _scan(texts, phrase):
    """Lines in which the phrase begins, by going through every text."""
    wanted, found = [w.lower() for w in re.findall("[A-Za-z0-9_]+", phrase)], Counter()
    for path, text in texts.items():
        words = [(w.lower(), no) for no, line in enumerate(text.split("\n"), 1) for w in re.findall("[A-Za-z0-9_]+", line)]
        for i in range(len(words) if wanted else 0):
            if [w for w, _ in words[i:i + len(wanted)]] == wanted:
                found[path, words[i][1], text.split("\n")[words[i][1] - 1]] += 1
    return {(*k, n) for k, n in found.items()}


def test_phrases_equal_a_scan(spark, posts):
    location = scratch_path(spark, "test-index")
    word_index.write_word_index(spark.createDataFrame(list(posts.items()), "path string, content string"), location)
    for phrase in ("the ice", "the the the", "ICE", "stone, the-ice", "a_b ice2 the", "nowhere", "é", ""):
        assert set(map(tuple, word_index.search_phrase(spark, location, phrase).collect())) == _scan(posts, phrase), phrase


def test_search_reads_only_its_words(spark, posts, capsys):
    location = scratch_path(spark, "test-index")
    word_index.write_word_index(spark.createDataFrame(list(posts.items()), "path string, content string"), location)
    word_index.find_phrase(spark, location, "ice stone").explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[folder#\d+ IN \([\d,]+\)\]", plan) and "In(word, [ice,stone])" in plan


def test_shared_listeners_near_exact_counts_and_merged(spark):
    plays = spark.range(40_000).select(F.col("id").alias("user_id"), F.explode(F.array(
        F.lit(1), F.when(F.col("id") % 3 == 0, 2), F.when(F.col("id") < 50, 3), F.when(F.col("id") < 0, 4))).alias("artist_id")) \
        .where("artist_id is not null").withColumn("artist_id", F.col("artist_id").cast("long"))
    plays = plays.union(spark.createDataFrame([(-1, 5)], "user_id long, artist_id long"))
    whole, halves = scratch_path(spark, "whole"), scratch_path(spark, "halves")
    listeners.add_listeners(plays, whole)
    for half in (0, 1, 1):  # one half is added again
        listeners.add_listeners(plays.where(F.pmod("user_id", F.lit(2)) == half), halves)
    rows = {r["artist_id"]: (r["listeners"], r["shared"]) for r in listeners.shared_listeners(spark, whole, 1).collect()}
    assert rows == {r["artist_id"]: (r["listeners"], r["shared"]) for r in
                    listeners.shared_listeners(spark, halves, 1).collect()}
    assert rows[2] == (pytest.approx(13334, rel=0.1), pytest.approx(13334, abs=0.1 * (13334 * 40000) ** 0.5))
    assert rows[3] == (50, pytest.approx(50, abs=0.1 * (50 * 40000) ** 0.5 + 101)) and rows[5] == (1, 0)
    assert {r["shared"] for r in listeners.shared_listeners(spark, whole, 99).collect()} == {0}


def test_listeners_of_the_play_lines(spark, sf001):
    plays, _ = records.R.parse_play_lines(spark.read.parquet(f"{sf001}/play_lines.parquet"))
    users: dict[int, set[int]] = {}
    for r in plays.select("artist_id", "user_id").distinct().collect():
        users.setdefault(r["artist_id"], set()).add(r["user_id"])
    rows = records.shared_listeners(spark, sf001).collect()
    assert {r["artist_id"] for r in rows} == users.keys() - {1}
    for r in rows:
        own, shared = users[r["artist_id"]], len(users[r["artist_id"]] & users[1])
        either = len(own | users[1])
        assert abs(r["listeners"] - len(own)) <= 0.1 * len(own) + 1
        assert abs(r["shared"] - shared) <= 0.1 * (shared * either) ** 0.5 + either / 400 + 1


def test_sample_is_fair_and_the_same_for_any_layout(spark):
    # Artist 1 has 4,000 lines, a quarter of them equal; artist 2 has fewer than k.
    rows = [(i if i % 4 else 0, 1, 1 if i % 4 == 0 else 2) for i in range(4000)] + [(7, 2, 1)] * 30
    plays = spark.createDataFrame(rows, "user_id long, artist_id long, plays long")
    drawn = sorted(map(tuple, sample_per_group(plays, "artist_id", 400).collect()))
    assert drawn == sorted(map(tuple, sample_per_group(plays.orderBy(F.rand(3)).repartition(7), "artist_id", 400).collect()))
    assert Counter(a for _, a, _ in drawn) == {1: 400, 2: 30}
    assert abs(sum(a == 1 and p == 1 for _, a, p in drawn) - 100) <= 5 * 10 + 2
    assert not Counter(drawn) - Counter(rows)
    assert drawn != sorted(map(tuple, sample_per_group(plays, "artist_id", 400, seed=1).collect()))


def test_history_of_changed_rows(spark):
    day = [dt.date(2026, 1, d) for d in range(1, 6)]
    loads = [[(1, "a", None), (2, "b", 1), (3, "c", 1)], [(1, "a", 5), (3, "c", 1)], [], [(1, "a", None), (2, "b", 1)]]
    history = RowHistory(spark, f"history_{uuid.uuid4().hex[:8]}", location=scratch_path(spark, "test-history"))

    def take_in(i, rows=None):
        history.take_in(spark.createDataFrame(rows if rows is not None else loads[i], "id long, name string, size int"), day[i])

    for i in range(4):
        take_in(i)
    expected = {(1, "a", None, day[0], day[1]), (2, "b", 1, day[0], day[1]), (3, "c", 1, day[0], day[2]),
                (1, "a", 5, day[1], day[2]), (1, "a", None, day[3], None), (2, "b", 1, day[3], None)}
    assert set(map(tuple, history.periods().collect())) == expected
    take_in(3)
    assert sorted(map(tuple, history.periods().collect()), key=repr) == sorted(expected, key=repr)
    # A corrected latest load replaces what the first try wrote; an earlier one is refused.
    take_in(3, [])
    assert history.periods().where("valid_to is null").count() == 0 and history.periods().count() == 4
    with pytest.raises(ValueError, match="comes after"):
        take_in(0)


def test_counts_by_item_move_no_ratings(spark, capsys):
    rows = [(u, 50 if u % 3 else u, float(u % 5 + 1), dt.datetime(2026, 1, 1)) for u in range(3000)] + [(1, 2, None, None)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp")
    name = f"stored_{uuid.uuid4().hex[:8]}"
    for run in range(2):
        stored = rating_store.store_by_item(ratings, name, 8, scratch_path(spark, f"stored-{run}"))
    assert stored.count() == 3000 and stored.where("item_id = 50").select("part").distinct().count() > 100
    result = rating_store.with_item_means(stored)
    hot = [r for r in result.collect() if r["item_id"] == 50]
    assert len(hot) == hot[0]["item_ratings"] == 2000
    assert hot[0]["item_mean"] == pytest.approx(sum(u % 5 + 1 for u in range(3000) if u % 3) / 2000)
    stored.groupBy("item_id", "part").count().explain()
    assert "Exchange" not in capsys.readouterr().out
