"""Splitting, hashing, stop words, TF-IDF and cosine on small corpora built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from corvina.functions.text import content_lines, space_tokens, split_dropping_trailing, utf16_length, word_pieces
from corvina.operators import text as T
from corvina.plans.newsgroups import _sport_sentences, fit_tfidf


@pytest.mark.parametrize("text,expected", [
    ("a b.", ["a", "b"]), ("a  b  ", ["a", "b"]), ("!!!", []), (".a b", ["", "a", "b"]),
    ("", [""]), ("a_b x1", ["a_b", "x1"]), ("café über", ["caf", "ber"]), ("AbKC", ["ab", "c"]),
])
def test_word_pieces_follow_jvm_split(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(word_pieces("t").alias("p")).first()
    assert row["p"] == expected


@pytest.mark.parametrize("text,expected", [
    ("1001 7 55", ["1001", "7", "55"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]),
    ("a b  ", ["a", "b"]), ("", [""]), ("   ", []), ("a\tb", ["a\tb"]),
])
def test_space_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(space_tokens("t").alias("p")).first()
    assert row["p"] == expected


def test_content_lines(spark):
    df = spark.createDataFrame([("a\nb\n",), ("",), ("\n",), ("x\n\ny",)], "c string")
    got = [r["l"] for r in df.select(content_lines("c").alias("l")).collect()]
    assert got == [["a", "b"], [], [""], ["x", "", "y"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    row = spark.createDataFrame([("a\U0001F600é",)], "t string").select(utf16_length("t").alias("n")).first()
    assert row["n"] == 4


@pytest.fixture()
def corpus(spark):
    # A made-up four-document corpus in two groups.
    rows = [("/c/hockey/52554", "hockey", "The hockey puck, the ice."),
            ("/c/hockey/52555", "hockey", "The hockey hockey goal 42"),
            ("/c/baseball/60001", "baseball", ".The bat a ball x1"),
            ("/c/baseball/60002", "baseball", "the 42 42")]
    return spark.createDataFrame(rows, "path string, group_name string, text string")


def test_word_counts_and_stopwords(corpus):
    counts = {r["term"]: r["n"] for r in T.word_counts(corpus).collect()}
    assert counts["the"] == 5 and counts["42"] == 3 and counts["hockey"] == 3 and counts[""] == 1
    assert [r["term"] for r in T.corpus_stopwords(corpus, 1).collect()] == ["the"]
    assert [r["term"] for r in T.corpus_stopwords(corpus, 2).collect()] == ["the", "42"]
    assert [r["term"] for r in T.corpus_stopwords(corpus, 2, drop_digits=True).collect()] == ["the", "hockey"]
    assert sorted(r["term"] for r in T.rare_tokens(corpus).collect()) == ["", "a"]


def test_tokens_keep_order_and_repeats(corpus):
    got = {r["path"]: r["tokens"] for r in T.token_arrays(corpus, ["the"]).collect()}
    assert got["/c/hockey/52554"] == ["hockey", "puck", "ice"]
    assert got["/c/hockey/52555"] == ["hockey", "hockey", "goal"]
    assert got["/c/baseball/60001"] == ["bat", "ball"]
    assert got["/c/baseball/60002"] == []


def _brute_cosines(weights):
    vecs = {}
    for r in weights.collect():
        vecs.setdefault(r["path"], {})[r["feature"]] = r["weight"]

    def cos(a, b):
        va, vb = vecs.get(a, {}), vecs.get(b, {})
        na = math.sqrt(sum(v * v for v in va.values()))
        nb = math.sqrt(sum(v * v for v in vb.values()))
        if na == 0 or nb == 0:
            return None
        return sum(v * vb.get(f, 0.0) for f, v in va.items()) / (na * nb)
    return vecs, cos


def test_filtered_vocabulary(spark):
    # Made-up text: 'x' and digit pieces are removed, then the single most frequent piece.
    docs = spark.createDataFrame([("p", "aa aa aa bb bb cc x 12 d4")], "path string, text string")
    got = {r["term"]: r["n"] for r in T.filtered_vocabulary(docs, k=1).collect()}
    assert got == {"bb": 2, "cc": 1}


def test_pieces_are_found_in_one_pass(spark):
    # A search for separators at the end took longer than the split itself.
    assert "regexp_replace" not in str(word_pieces("t"))
    texts = ["", "--", "-a--b-", "a b", "é_1é", "\u212a\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(word_pieces("t")).collect()
    assert [r[0] for r in rows] == [[""], [], ["", "a", "b"], ["a", "b"], ["", "_1"], [], None]


def test_terms_of_a_document_lie_in_one_file(spark):
    docs = spark.createDataFrame([(f"/news/{i}", f"common words and number{i % 7} word{'x' * i}") for i in range(60)], "path string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tf = fit_tfidf(docs, k=0, materialize=True).tf
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tf.inputFiles()) > 1
    files = tf.select("path", F.input_file_name()).distinct().collect()
    assert len(files) == len({r["path"] for r in files}) == 60


def test_sentences_are_split_once(spark, sf001):
    sentences = _sport_sentences(spark, sf001, "rec.sport.*")
    assert sentences.inputFiles() and not any("newsposts" in f for f in sentences.inputFiles())
