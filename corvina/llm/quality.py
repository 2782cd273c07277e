"""Quality rules for documents: length, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corvina.llm.repetition import covered, repeat_lengths
from corvina.sources.tables import read_table

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Words whose suffixes are sorted at once; a longer text is sorted alone.
SORTED_WORDS = 200_000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered_words", "longest_repeat"]


def measure(texts: list[str | None], repeat_words: int) -> dict[str, np.ndarray]:
    """The measures of each text, by name; ``repeat_words`` is the least length of a repeated passage."""
    out: dict[str, list] = {m: [] for m in MEASURES}
    waiting: list[list[bytes]] = []

    def sort_waiting() -> None:
        lengths = repeat_lengths(waiting)
        ends = np.cumsum([0, *map(len, waiting)])
        for name, marked in (("n_repeat_words", covered(lengths, 3, 3)),
                             ("n_covered_words", covered(lengths, repeat_words))):
            out[name] += np.diff(np.append(0, np.cumsum(marked))[ends]).tolist()
        out["longest_repeat"] += [int(lengths[a:b].max(initial=0)) for a, b in zip(ends, ends[1:])]
        waiting.clear()

    n_waiting = 0
    for text in texts:
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text) - sum(map(data.count, SPACES)))
        out["n_symbols"].append(sum(map(data.count, SYMBOLS)))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        if waiting and n_waiting + len(words) > SORTED_WORDS:
            sort_waiting()
            n_waiting = 0
        waiting.append(words)
        n_waiting += len(words)
    sort_waiting()
    return {m: np.array(v, dtype=np.int64) for m, v in out.items()}


def verdicts(m: dict[str, np.ndarray], max_covered: float, max_repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """``(base_failed, kept)``: the plain rules, and those together with the limits on repeated passages."""
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    repeats = (m["n_covered_words"] > max_covered * m["n_words"]) | (m["longest_repeat"] > max_repeat)
    return failed, ~failed & ~repeats


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeat_words: int = 8,
                   max_covered: float = 0.4, max_repeat: int = 200) -> DataFrame:
    """One row per document with its measures and the verdict ``kept``.

    Words are runs of anything but ASCII white space.  A document fails with
    fewer than 50 words or if over half of them lie in three-word windows that
    the text repeats (``base_failed``).  It is also not kept if its repeated
    passages of at least ``repeat_words`` words cover more than ``max_covered``
    of it, or if the longest repeat exceeds ``max_repeat`` words.  A null text
    counts as empty and fails; repeated rows each get their row.
    """
    kind = docs.schema[id_col].dataType
    flags = ["base_failed", "kept"]
    schema = T.StructType([T.StructField("doc_id", kind), *(T.StructField(m, T.LongType()) for m in MEASURES),
                           *(T.StructField(f, T.BooleanType()) for f in flags)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measure(batch.column(1).to_pylist(), repeat_words)
            columns = [*m.values(), *verdicts(m, max_covered, max_repeat)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *MEASURES, *flags])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, text_col: str = "text", repeat_words: int = 8,
                        max_covered: float = 0.4, max_repeat: int = 200) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, with all their columns and in one pass."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measure(batch.column(at).to_pylist(), repeat_words)
            yield batch.filter(pa.array(verdicts(m, max_covered, max_repeat)[1]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents"))
