"""Token ids and decoded texts, against the library for the same vocabulary."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corvina.llm.encoding import document_encodings, encode_texts
from corvina.llm.prefix_trie import END, WordEncoder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(df, texts, path):
    library = Tokenizer.from_file(path)
    rows = df.collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == ids, texts[r["doc_id"]]
        assert r["n_tokens"] == len(ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(documents, path):
    # Made-up texts: added tokens inside words, odd white space, marks that combine, runs without spaces.
    texts = [None, "", " ", "Hello world", "don't WON'T 're", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|endof",
             "tab\there\x1cno\x1dbreak\x85next　wide", "é ́x ΣΑΣ İstanbul ǅ", "12345 a1b2", "x" * 5000,
             "日本語のテキスト" * 40, "\0 a\0b", "🙂👩‍👩‍👧 </w> a</w>", "﻿bom ​zero", "Ω ﬁ Ａ"]
    _check(encode_texts(documents(list(enumerate(texts))), path), texts, path)


def test_whole_table(spark, small_data, path):
    docs = spark.read.parquet(os.path.join(small_data, "documents.parquet"))
    texts = dict(docs.select("doc_id", "text").collect())
    _check(encode_texts(docs, path), texts, path)
    assert document_encodings(spark, small_data, path).count() == len(texts)


def test_empty_table_and_other_names(spark, documents, path):
    assert encode_texts(documents([]), path).count() == 0
    df = spark.createDataFrame([("k", "a word", 1)], "name string, body string, n_tokens int")
    assert encode_texts(df, path, "name", "body").first()["doc_id"] == "k"


def test_random_merges_against_plain_merging():
    """Encodings equal those of merging the best pair until none is left."""
    rng = random.Random(1)
    for _ in range(60):
        tokens, merges = ["a", "b", "c", "a" + END, "b" + END, "c" + END], []
        for _ in range(12):
            pair = rng.choice([t for t in tokens if END not in t]), rng.choice(tokens)
            if pair[0] + pair[1] not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        encoder = WordEncoder({t: i for i, t in enumerate(tokens)}, merges)
        words = {"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(50)}
        for word, ids in encoder.encode({w + END for w in words}).items():
            parts = [*word[:-2], word[-2:]]
            while pairs := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]:
                i = min(pairs)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            assert [tokens[i] for i in ids] == parts
