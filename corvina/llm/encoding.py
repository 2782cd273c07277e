"""Token ids of whole documents for a byte-pair vocabulary with word ends, and the texts they decode to."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvina.llm.prefix_trie import END, WordEncoder
from corvina.sources.tables import read_table

#: Texts that go through one trie.
BATCH_ROWS = 1000


class WordEndTokenizer:
    """Encodes and decodes texts as the ``tokenizers`` library does for the same definition.

    The library normalises texts and splits them into words; the words are
    encoded here.  Only vocabularies whose words hold no white space and end
    with a suffix are accepted.
    """

    #: What stands between white space, as the library tells it.
    chunks = staticmethod(re.compile(r"[\S\x1c-\x1f]+").findall)
    #: Chunks, and words, whose ids are held at most; beyond, they are encoded anew.
    MAX_CHUNKS = 800_000

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or config["decoder"] or config["post_processor"]:
            raise ValueError("not a byte-pair vocabulary with word ends and plain decoding")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or " " in t["content"]
               for t in config["added_tokens"]):
            raise ValueError("added tokens that take in what is around them")
        library = Tokenizer.from_str(definition)
        if [w for w, _ in library.pre_tokenizer.pre_tokenize_str("a a")] != ["a", "a"]:
            raise ValueError("the words hold white space")
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str

        def marked(token: str) -> str:
            return token[:-len(suffix)] + END if token.endswith(suffix) else token

        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.encoder = WordEncoder({marked(t): i for t, i in model["vocab"].items()},
                                   [(marked(a), marked(b)) for a, b in merges])
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self.texts = {i: t for t, i in (model["vocab"] | self.added).items()}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _words(self, parts: list[str]) -> list[list[str]]:
        """The words of each part; parts hold no white space."""
        text = self.normalize(" ".join(parts))
        words, at, end = [[] for _ in parts], -1, -1
        for word, (start, _) in self.split(text):
            while start >= end:
                at, end = at + 1, text.find(" ", end + 1)
                end = len(text) if end < 0 else end
            words[at].append(word + END)
        return words

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encode chunks that were not met before, all in one trie."""
        parts = [(chunk, part) for chunk in chunks
                 for part in (self.find_added.split(chunk) if self.find_added else [chunk]) if part]
        plain = [part for _, part in parts if part not in self.added]
        words = self._words(plain)
        for word, ids in self.encoder.encode({w for part in words for w in part if w not in self.words}).items():
            self.words[word] = b"".join(i.to_bytes(4, "little") for i in ids)
        encoded = iter(words)
        for chunk, part in parts:
            ids = self.added[part].to_bytes(4, "little") if part in self.added else \
                b"".join(map(self.words.__getitem__, next(encoded)))
            self.known[chunk] = self.known.get(chunk, b"") + ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit integers."""
        chunks = [self.chunks(text) for text in texts]
        if len(self.known) > self.MAX_CHUNKS:
            self.known.clear()
        if len(self.words) > self.MAX_CHUNKS:
            self.words.clear()
        self._learn({c for text in chunks for c in text if c not in self.known})
        return [b"".join(map(self.known.__getitem__, text)) for text in chunks]

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for, tokens joined by spaces, added ones included."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _tokenizer(definition: str) -> WordEndTokenizer:
    """One for each Python worker, so that words met in one task serve the next."""
    return WordEndTokenizer(definition)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row, from its whole text.

    ``ids`` packs the token ids as little-endian 32-bit integers, without
    begin and end tokens; ``decoded`` is the text that they decode to.  A null
    text counts as empty and has no tokens.  The definition is read here and
    sent along, so executors need no file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                ids = tokenizer.encode([text.as_py() or "" for text in rows.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(tokenizer.decode, ids), pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    The vocabulary defaults to the 49k one with word ends in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
