"""Token counts of documents for a byte-pair vocabulary, against a context limit."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.transducer import PieceTransducer
from corvina.sources.tables import read_table


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece BPE model that texts can become, with their merge scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not any(test(i) for test in special)}


@lru_cache(1)
def _transducer(pieces: tuple[tuple[str, float], ...], memory: float) -> PieceTransducer:
    """One for each Python worker, so that states compiled for one task serve the next."""
    return PieceTransducer(dict(pieces), memory)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096, memory: float = 1.0) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row, from its whole text.

    Counts equal those of the model's library without begin and end tokens.
    A null text counts as empty and has none.  The model is read here and
    its pieces are sent along, so executors need no model file.  A smaller
    share of ``memory`` makes counting slower, not less exact.
    """
    pieces = tuple(read_pieces(model_path).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(pieces, memory)
        for batch in batches:
            counts = transducer.count(text.as_py() or "" for text in batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(id_col, size.alias("n_bytes"), text_col) \
        .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    """Path of the 32k piece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document; the model defaults to the 32k piece model in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"), model_path or default_model())
