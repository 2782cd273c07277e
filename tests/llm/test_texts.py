"""Per-document operators against plain re-computations on small texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from corvina.llm.licences import document_licences, licence_labels, parse_expression
from corvina.llm.quality import keep_good_documents, quality_report
from corvina.llm.token_counts import count_tokens, document_token_counts, read_pieces
from corvina.llm.transducer import PieceTransducer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(11)
    parts = ["alpha", "beta", "gamma", "Été", "#", "a|b", "\n", "\n\n", "\t", " ", "  ", "same line here\n", "中文"]
    made = [" ".join(rng.choices(parts, k=rng.choice([3, 60, 200]))) for _ in range(40)]
    distinct = " ".join(f"word{i}" for i in range(100))
    return [None, "", " \n ", "one", distinct, distinct + " " + distinct, "again " * 5000, *made]


def longest_repeats(words):
    """Longest repeated sequence from each word on, by comparing all pairs."""
    best = [0] * len(words)
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best[i], best[j] = max(best[i], k), max(best[j], k)
    return best


def marked(best, least, span=None):
    return len({j for i, k in enumerate(best) if k >= least for j in range(i, i + (span or k))})


def test_quality_matches_brute_force(spark, documents):
    texts = [t for t in odd_texts() if len(t or "") < 5000]
    got = {r.doc_id: r for r in quality_report(documents(enumerate(texts)), repeat_words=4).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        best, row = longest_repeats(words), got[i]
        repeated = marked(best, 3, 3)
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert (row.n_covered_words, row.longest_repeat) == (marked(best, 4), max(best, default=0))
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert row.kept == (not row.base_failed and marked(best, 4) <= 0.4 * len(words) and max(best) <= 200)


def test_good_documents_keep_their_columns(spark, documents):
    clean = " ".join(f"word{i}" for i in range(100))
    docs = documents([(1, clean), (2, None), (3, "again " * 5000), (4, clean), (4, clean)]).withColumnRenamed("lang", "kept")
    rows = keep_good_documents(docs).collect()
    assert [r.doc_id for r in rows] == [1, 4, 4]
    assert rows[0] == docs.first()
    assert keep_good_documents(documents([])).collect() == [] == quality_report(documents([])).collect()


def test_tokens_match_the_library(spark, documents, small_data):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [*odd_texts(), "<s> </s> <unk> <0x0A>", "x" * 3000, "▁ ▁a", "\r\x00﻿🙂"]
    rows = count_tokens(documents(enumerate(texts)), PIECES, limit=100).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        n = len(library.encode(text))
        assert tuple(row)[1:] == (len(text.encode()), n, n > 100)
    stored = spark.read.parquet(os.path.join(small_data, "documents.parquet")).select("doc_id", "text").collect()
    counted = {r.doc_id: r.n_tokens for r in document_token_counts(spark, small_data).collect()}
    assert counted == {r.doc_id: len(library.encode(r.text or "")) for r in stored}


def test_states_can_be_dropped_at_any_time(monkeypatch):
    transducer = PieceTransducer(read_pieces(PIECES))
    texts = ["unbelievable constructions", "Überraschungen, 12345 wörter"] * 3
    want = transducer.count(texts).tolist()
    monkeypatch.setattr(PieceTransducer, "MAX_STATES", 3)
    monkeypatch.setattr(PieceTransducer, "MAX_CHUNKS", 1)
    assert PieceTransducer(read_pieces(PIECES)).count(texts).tolist() == want


@pytest.mark.parametrize("text, labels, free", [
    ("GPL-2.0+", {"gpl"}, 0.4), ("LGPL-2.1+ OR GPL-3.0", {"lgpl", "gpl"}, 0.6), ("MIT", {"mit"}, 1.0), ("MIT OR GPL-2.0-only", {"mit", "gpl"}, 1.0), ("MIT AND GPL-2.0", {"mit", "gpl"}, 0.4),
    ("GPL-2.0 OR MIT AND CC-BY-NC-4.0", {"gpl", "mit", "cc-by-nc"}, 0.4),
    ("(GPL-2.0 OR MIT) AND CC-BY-NC-4.0", {"gpl", "mit", "cc-by-nc"}, 0.1),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", {"gpl"}, 0.7), ("((MIT", {"mit"}, 1.0), ("MIT AND", {"mit"}, 1.0),
    (") MIT", set(), 1.0), ("", set(), 1.0), ("Apache-2.0 -->", {"apache"}, 1.0)])
def test_licence_expressions(text, labels, free):
    assert parse_expression(text) == (labels, pytest.approx(free))


def test_licences_match_brute_force(spark, documents, small_data):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = [*odd_texts(), "MIT License", "the mit-license; Apache\nLICENSE mit license x", "submit license mité license",
             "general public general public license", "SPDX-License-Identifier: BSD-3-Clause OR MIT\nthe rest"]
    rows = {r.doc_id: r for r in licence_labels(documents(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(at, label) for at in range(len(words)) for p, label in phrases.items()
                if words[at:at + len(p.split())] == p.split()]
        places = [at for at, _ in hits]
        assert tuple(rows[i])[1:6] == (len(words), len(hits), min(places, default=None), max(places, default=None),
                                       ",".join(sorted({label for _, label in hits})))
        assert 0 <= rows[i].score <= 1
    assert rows[len(texts) - 1].labels == "bsd,mit"
    assert Counter(r.labels for r in document_licences(spark, small_data).collect())[""] > 150
