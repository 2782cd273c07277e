"""Aligns the tokens that two tokenizers make of the same texts.

Where a token of each ends at the same byte and the next token of each begins
with a space, a text is cut into windows, mostly of one word.  The same windows
come up again and again, so their two tuples of token ids and the alignment of
these are kept.

Two tokens that end at the same byte are linked.  The bytes of the shorter one
then end the longer one, so the vocabularies bound how many different pairs of
ids can ever be linked: less than the bytes of all their tokens together.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvina.llm.tables import materialize
from corvina.sources.tables import read_table

#: How byte-level vocabularies split a text into words, spaces in front included.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts that are encoded, or whose links are looked up, at once.
BATCH_ROWS = 500


class ByteTokenizer:
    """A byte-level vocabulary of the ``tokenizers`` library; strings of special tokens are plain text."""

    #: The faster library cannot split runs of white space that are much longer.
    long_run = re.compile(r"\s{50000}").search

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.definition = definition
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        # Byte-level vocabularies write bytes as printable characters: these stand for themselves, the others
        # for U+0100 and up.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in printable} | {
            chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items()}
        made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if config["normalizer"] or config["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False,
                                                               "trim_offsets": True, "use_regex": True} \
                or made != sorted(set(made)):
            raise ValueError("not a plain byte-level vocabulary with ids in the order of its merges")
        self.fast = tiktoken.Encoding("bytes", pat_str=WORDS, special_tokens={},
                                      mergeable_ranks={b: i for i, b in self.bytes.items()})

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50000 and self.long_run(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """What every id of a piece model stands for: bytes, or the piece with its marks as spaces."""
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}


class Alignment(NamedTuple):
    """Token numbers of A and B, groups as text, and packed links; ``whole`` tells whether B's pieces spell the text."""

    n_a: int
    n_b: int
    groups: str
    links: bytes
    whole: bool


class Aligner:
    """Aligns the ids of a byte-level vocabulary (A) with those of a piece model (B)."""

    #: Before a space between words, both have a token's end: neither has tokens with a space after a visible character.
    anchors = re.compile(r"(?<=\S)(?= \S)")
    #: Windows whose alignment is held at most, and their characters; others are aligned anew.
    MAX_WINDOWS, MAX_LENGTH = 200_000, 64

    def __init__(self, definition: str, model: bytes):
        self.a = ByteTokenizer(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = piece_bytes(self.b)
        if any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in (*self.a.bytes.values(), *self.b_bytes.values())):
            raise ValueError("some tokens hold a space after a visible character")
        # A's ids spell a window's text, and B's follow from it, so the text stands for both tuples of ids.
        self.windows: dict[str, Alignment] = {}

    def _align(self, text: str, b: list[int]) -> Alignment:
        """Align a window with B's ids ``b``."""
        a, a_bytes, b_bytes = self.a.encode(text), self.a.bytes, self.b_bytes
        if b"".join([b_bytes[i] for i in b]) != text.encode():
            return Alignment(0, 0, "", b"", False)
        groups, links, a_names, b_names = [], [], [str(i) for i in a], [str(i) for i in b]
        b_places = {end: place for place, end in enumerate(accumulate([len(b_bytes[i]) for i in b]), 1)}
        first = second = 0
        for place, end in enumerate(accumulate([len(a_bytes[i]) for i in a]), 1):
            if end in b_places:
                both = b_places[end]
                groups.append(f"{','.join(a_names[first:place])}|{','.join(b_names[second:both])}")
                links += b[both - 1], a[place - 1]
                first, second = place, both
        return Alignment(len(a), len(b), ";".join(groups), array("i", links).tobytes(), True)

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """``(tokens of A, tokens of B, groups, links)`` of every text."""
        if len(self.windows) > self.MAX_WINDOWS:
            self.windows.clear()
        parts = [self.anchors.split(" " + text) if text else [] for text in texts]
        new = list({part for text in parts for part in text if part not in self.windows})
        # The piece model puts the space in front of a window there itself.
        for part, b in zip(new, self.b.encode([part[1:] for part in new], num_threads=1)):
            self.windows[part] = self._align(part, b)
        for text in parts:
            n_a, n_b, groups, links, whole = zip(*map(self.windows.__getitem__, text)) if text else ([],) * 5
            yield (sum(n_a), sum(n_b), ";".join(groups), b"".join(links)) if text and all(whole) else (0, 0, "", b"")
        # Long windows hardly come up again, and a few of them can fill the memory.
        for part in new:
            if len(part) > self.MAX_LENGTH:
                del self.windows[part]


@lru_cache(1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One for each Python worker, so that windows met in one task serve the next."""
    return Aligner(definition, model)


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, groups, links)`` for every row, from its whole text.

    A is the byte-level vocabulary at ``byte_path``, which gets the text with a
    space in front, as the piece model B at ``piece_path`` puts one there
    itself.  ``groups`` lists the ids between two places where both have a
    token's end, like ``a1,a2|b1;a3|b2,b3``.  ``links`` has a number for each
    two tokens that end together: A's id times 2^32 plus B's.  A text that is
    null, empty or changed by either tokenizer has no tokens.
    """
    with open(byte_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                n_a, n_b, groups, links = zip(*aligner.align(rows.column(1).to_pylist()))
                # A pair of 32-bit ids is one 64-bit number.
                ends = np.cumsum([0, *(len(packed) // 8 for packed in links)])
                lists = pa.ListArray.from_arrays(ends.astype("i4"), np.frombuffer(b"".join(links), "<i8"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), lists], ["doc_id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, n, best)``: how often each pair of ids is linked, and whether no other is more often for its B id."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    same_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def rated(batch: pa.RecordBatch, links: np.ndarray, n: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace the last column, lists of links, by their number, how many are ``best``, and the sum of their ``n``.

    A batch can hold millions of links, so only those of some rows are looked up at once.
    """
    names = [*batch.schema.names[:-1], "n_links", "n_best", "count_sum"]
    for start in range(0, batch.num_rows, BATCH_ROWS):
        rows = batch.slice(start, BATCH_ROWS)
        lists = rows.column(rows.num_columns - 1)
        at = np.searchsorted(links, lists.flatten().to_numpy())
        ends = np.cumsum(lists.value_lengths().to_numpy())
        sums = [np.diff(np.append(0, np.cumsum(v))[np.append(0, ends)]) for v in (np.ones_like(at), best[at], n[at])]
        yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *[pa.array(s, pa.int64()) for s in sums]], names)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``, by the counts over all rows.

    ``n_best`` counts the links that are their B id's most frequent one, and
    ``count_sum`` adds up how often each link's pair is linked.  ``aligned``
    is read twice, so it should be a written table.
    """
    counts = link_counts(aligned).orderBy("link").toArrow()
    table = aligned.sparkSession.sparkContext.broadcast([counts.column(c).to_numpy() for c in ("link", "n", "best")])
    others = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*others, *[F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker may still hold the windows of an earlier task, which nobody needs here.
        _aligner.cache_clear()
        for batch in batches:
            yield from rated(batch, *table.value)

    return aligned.select(*others, "links").mapInArrow(run, schema)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary align in every document.

    The vocabularies are read from ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_texts(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    saved = materialize(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"),
                                       digest.alias("groups_sha256"), "links"), "aligned-tokens")
    return rate_links(saved).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
