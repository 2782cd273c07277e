"""Token alignments of two vocabularies, against byte offsets compared one by one."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from corvina.llm.alignment import Aligner, align_texts, document_alignments, piece_bytes, rate_links, rated
from corvina.llm.tables import materialize


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _expected(texts, paths):
    """Groups and links of every text, from the places where tokens end."""
    a_model = Tokenizer.from_file(paths[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    b_bytes = piece_bytes(b_model)
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b = b_model.encode(text) if text else []
        if not text or b"".join(b_bytes[i] for i in b) != (" " + text).encode():
            yield 0, 0, [], []
            continue
        a_ends, b_ends, at = {}, {}, 0
        for i, token in enumerate(a.tokens):
            at += len(token)  # every character of a byte-level token is a byte
            a_ends[at] = i
        at = 0
        for j, token in enumerate(b):
            at += len(b_bytes[token])
            b_ends[at] = j
        groups, links, first, second = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            i, j = a_ends[end] + 1, b_ends[end] + 1
            groups.append((a.ids[first:i], b[second:j]))
            links.append((a.ids[i - 1], b[j - 1]))
            first, second = i, j
        yield len(a.ids), len(b), groups, links


def _check(aligned, texts, paths):
    """Compare the aligned texts and their rated links with what is expected."""
    saved = materialize(aligned, "test-aligned")
    expected = dict(zip(texts, _expected(texts.values(), paths)))
    counts = Counter(link for *_, links in expected.values() for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = rate_links(saved).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_a, n_b, groups, links = expected[r["doc_id"]]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r["n_a"], r["n_b"], r["groups"]) == (n_a, n_b, text)
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (
            len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_odd_texts(documents, paths):
    # Made-up texts: special strings, spaces at both ends, the piece model's own space mark, characters in pieces.
    texts = [None, "", " ", "Hello world", " two  spaces ", "a<|endoftext|>b </s> <0x41>", "mark ▁ here", "\0", "\t\r\n x",
             "日本語 テキスト", "🙂👩‍👩‍👧 ok", "x" * 3000, "a" + " " * 60000 + "b", "Hello world", "don't 12345"]
    _check(align_texts(documents(list(enumerate(texts))), *paths), dict(enumerate(texts)), paths)


def test_whole_table(spark, small_data, paths):
    docs = spark.read.parquet(os.path.join(small_data, "documents.parquet"))
    texts = dict(docs.select("doc_id", "text").collect())
    _check(align_texts(docs, *paths), texts, paths)
    assert document_alignments(spark, small_data).count() == len(texts)


def test_empty_table_and_texts_without_tokens(spark, documents, paths):
    assert rate_links(materialize(align_texts(documents([]), *paths), "none")).count() == 0
    rows = rate_links(materialize(align_texts(documents([(None, None), (1, "")]), *paths), "nulls")).collect()
    assert [(r["n_a"], r["n_links"], r["count_sum"]) for r in rows] == [(0, 0, 0)] * 2


def test_long_windows_are_not_held(paths):
    with open(paths[0], encoding="utf-8") as definition, open(paths[1], "rb") as model:
        aligner = Aligner(definition.read(), model.read())
    # A made-up text with a word of 50,000 characters.
    text = "a word " + "xyz12" * 10_000 + " and another"
    first, second = (list(aligner.align([text])) for _ in range(2))
    assert first == second and first[0][0] > 10_000
    assert " word" in aligner.windows and max(map(len, aligner.windows)) <= 64


def test_links_of_a_large_batch_are_looked_up_piecemeal():
    # Made-up links: 10,000 rows of 300 each, which take 24 MB.
    links, n = np.arange(0, 2000, 2), np.arange(1000)
    lists = pa.ListArray.from_arrays(np.arange(0, 3_000_001, 300, "i4"), np.tile(links, 3000))
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), lists], ["doc_id", "links"])
    tracemalloc.start()
    totals = np.zeros(4, np.int64)
    for rows in rated(batch, links, n, n % 2 == 0):
        totals += [rows.num_rows, *(sum(rows.column(c).to_pylist()) for c in ("n_links", "n_best", "count_sum"))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert totals.tolist() == [10_000, 3_000_000, 1_500_000, 3000 * 499_500]
    assert peak < 12e6
