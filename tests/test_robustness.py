"""Malformed lines, long separator runs, restarts and saved outputs."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from corvina.functions.text import comma_fields, space_tokens, trim_controls, trim_spaces_tabs, word_pieces
from corvina.plans import newsgroups, records, rentals
from corvina.sources.corpus import training_posts
from corvina.streaming import logs


@pytest.mark.parametrize("split, mark", [(word_pieces, "-"), (space_tokens, " "), (comma_fields, ","),
                                         (trim_controls, " "), (trim_spaces_tabs, "\t")])
def test_long_separator_runs_take_linear_time(spark, split, mark):
    # Made-up text: the run of separators is longer than any real one.
    df = spark.createDataFrame([(f"a{mark * 60000}b{mark * 60000}",)], "t string")
    started = time.perf_counter()
    got = df.select(split("t").alias("x")).first()["x"]
    assert time.perf_counter() - started < 10
    assert got[0] == "a" and got[-1] == "b"


def test_rental_lines_of_any_length_are_accounted_for(spark):
    good = "1,7,2025-01-01,1,0,1,0,0,3,1,1,0.5,0.5,0.5,0.1,1,2,3"
    # Made-up faults: too short, empty, too long, no number.
    bad = ["1,2,3", "", good + ",9", good.replace("0.1", "x"), ",,,"]
    lines = spark.createDataFrame([(v,) for v in [good, "instant,station_id", *bad]], "value string")
    valid, rejected = rentals.parse_rental_lines(lines)
    assert valid.count() == 1
    assert sorted(r.value for r in rejected.collect()) == sorted(bad)


def test_error_lines_without_host_are_set_aside(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    # Made-up log lines; the last one only moves the event time on.
    lines = ["error", "2026-03-02T00:00:01.000Z", "2026-03-02T00:00:01.000Z  error", "x h error",
             "2026-03-02T00:00:01.000Z h error", "2026-03-02T00:00:59.999Z h error", "2026-03-02T00:01:00.000Z h error",
             "2026-03-02T09:00:00.000Z h fine"]
    for line in lines:
        spark.createDataFrame([(at, line)], logs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = logs.read_log_files(spark, str(tmp_path / "in"))
    paths = [str(tmp_path / x) for x in "abcdef"]
    logs.error_counts_by_host_minute(stream, *paths[:2], available_now=True).awaitTermination()
    logs.unplaced_error_lines(stream, *paths[2:4], available_now=True).awaitTermination()
    counted = {(r.host, r.minute_start): r.n for r in spark.read.parquet(paths[0]).collect()}
    assert counted == {("h", at): 2, ("h", at + dt.timedelta(minutes=1)): 1}
    assert sorted(r.value for r in spark.read.parquet(paths[2]).collect()) == sorted([lines[0], lines[2], lines[3]])
    logs.host_error_counts(stream, *paths[4:], available_now=True).awaitTermination()
    assert {r.host: r.n for r in logs.current_host_counts(spark, paths[4]).collect()} == {None: 1, "": 1, "h": 4}


def test_parsed_lines_and_rejected_ones_are_written(spark, sf001, tmp_path):
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    for job, table in ((records.parse_play_lines, "play_lines"), (records.parse_purchases, "purchase_lines"),
                       (records.parse_people, "people_lines")):
        n = job(spark, sf001, out, bad).count()
        rejected = spark.read.parquet(bad)
        assert rejected.where("reason is null").count() == 0 < rejected.count()
        assert n + rejected.count() == spark.read.parquet(f"{sf001}/{table}.parquet").count()


def test_saved_classifier_and_its_report(spark, sf001, tmp_path):
    newsgroups.newsgroup_naive_bayes(spark, sf001, output=str(tmp_path / "model"))
    fitted = newsgroups.naive_bayes_classify(spark, sf001)
    loaded = newsgroups.naive_bayes_classify(spark, sf001, saved_model=str(tmp_path / "model"))
    predicted = {r.path: r.predicted for r in fitted.collect()}
    assert predicted == {r.path: r.predicted for r in loaded.collect()}
    truth = {path: path.split("/")[-2] for path in predicted}
    report = {r.group_name: r for r in newsgroups.newsgroup_classifier_report(spark, sf001).collect()}
    assert set(report) == {*truth.values(), *predicted.values()}
    for group, r in report.items():
        n, said = list(truth.values()).count(group), list(predicted.values()).count(group)
        both = sum(truth[p] == predicted[p] == group for p in truth)
        assert (r.n_files, r.n_predicted, r.n_correct) == (n, said, both)
        assert (r.precision, r.recall) == (both / said if said else None, both / n if n else None)
        assert r.f1 == pytest.approx(2 * both / (n + said))


def test_group_patterns_take_other_characters_literally(spark):
    rows = [(f"/corpus/news/train/{g}/1",) for g in ("rec.a_b.x", "rec.aXb.x", "rec.a%.y", r"rec.a\b.z")]
    posts = spark.createDataFrame(rows, "path string")
    assert training_posts(posts, "rec.a_b.*").count() == 1
    assert training_posts(posts, "rec.a*").count() == 4
    assert training_posts(posts, r"rec.a\b.*").count() == 1
    assert training_posts(posts.where(F.lit(False)), "rec.a*").count() == 0
