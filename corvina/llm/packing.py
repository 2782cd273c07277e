"""Padded training batches from length buckets that waste the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.llm.tables import materialize
from corvina.llm.token_counts import count_tokens, default_model
from corvina.sources.tables import read_table

#: Lengths above this many tokens are rounded up by at most one part in as many,
#: which bounds the histogram whatever the texts.
EXACT_LENGTHS = 2048


def padded_length(length: Column) -> Column:
    """``length``, rounded up above EXACT_LENGTHS to a multiple of a power of two."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)) / EXACT_LENGTHS)) + 1)
    rounded = (F.ceil(length / step) * step).cast("long")
    return F.when(length > EXACT_LENGTHS, rounded).otherwise(F.greatest(length, F.lit(1)))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper ends of at most ``buckets`` length ranges that need the least padding in all.

    ``lengths`` ascend and ``counts`` tells how many texts have each; texts
    are padded to the upper end of their range.  The cost of ending a range
    at a length is a line in it for every possible begin, so the best begin
    comes from the lower hull of these lines.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    seen = np.append(0, np.cumsum(counts)).tolist()
    tokens = np.append(0, np.cumsum(counts * lengths)).tolist()
    ends, cost, begins = lengths.tolist(), [0, *[None] * n], []
    for _ in range(buckets):
        hull: list[int] = []
        at, new, begin = 0, [0, *[None] * n], [0] * (n + 1)

        def value(i: int, end: int) -> int:
            return cost[i] + tokens[i] - end * seen[i]

        for j in range(1, n + 1):
            i = j - 1
            if cost[i] is not None:
                while len(hull) - at >= 2 and _is_above(hull[-2], hull[-1], i, cost, tokens, seen):
                    hull.pop()
                hull.append(i)
            while len(hull) - at >= 2 and value(hull[at + 1], ends[j - 1]) <= value(hull[at], ends[j - 1]):
                at += 1
            begin[j] = hull[at]
            new[j] = value(hull[at], ends[j - 1]) + ends[j - 1] * seen[j] - tokens[j]
        cost = new
        begins.append(begin)
    out, j = [], n
    for begin in reversed(begins):
        if j:
            out.append(ends[j - 1])
            j = begin[j]
    return out[::-1]


def _is_above(a: int, b: int, c: int, cost: list, tokens: list, seen: list) -> bool:
    """Whether line b is nowhere below both a and c; lines have slope -seen."""
    ya, yb, yc = (cost[i] + tokens[i] for i in (a, b, c))
    return (yb - ya) * (seen[c] - seen[b]) >= (yc - yb) * (seen[b] - seen[a])


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16,
         batch_tokens: int = 32768) -> DataFrame:
    """Assign every document to a batch of its length bucket.

    Returns ``(doc_id, length, bucket, batch, place)``: ``bucket`` is the
    length to which the batch is padded, batches are numbered from 0 within
    their bucket and hold as many documents as ``batch_tokens`` allows, all
    full but the last.  A document longer than that has a batch of its own.
    Null and empty texts are padded to one token at least; repeated rows are packed each.

    The histogram is the one thing that reaches the driver: at most
    ``EXACT_LENGTHS`` rows for each doubling of the longest text.
    """
    sizes = docs.select(F.col(id_col).alias("doc_id"), length.alias("length"))
    sizes = materialize(sizes.withColumn("padded", padded_length(F.col("length"))), "lengths")
    histogram = np.array([tuple(r) for r in sizes.groupBy("padded").count().orderBy("padded").collect()],
                         dtype=np.int64).reshape(-1, 2)
    ends = best_boundaries(histogram[:, 0], histogram[:, 1], buckets) or [1]
    bucket = F.coalesce(*[F.when(F.col("padded") <= end, end) for end in ends]).cast("long")
    # A row's number in its bucket: those in earlier partitions, then its place in its own.
    spread = sizes.withColumn("bucket", bucket).repartitionByRange("bucket", "length", "doc_id") \
        .sortWithinPartitions("bucket", "length", "doc_id").withColumn("part", F.spark_partition_id())
    rows = materialize(spread, "ordered-lengths")
    before = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("bucket", "part").count() \
        .select("bucket", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part", "bucket").orderBy("length", "doc_id")
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return rows.withColumn("number", F.row_number().over(within) - 1).join(F.broadcast(starts), ["bucket", "part"]) \
        .withColumn("number", F.col("start") + F.col("number")) \
        .select("doc_id", "length", "bucket", F.floor(F.col("number") / per_batch).alias("batch"),
                (F.col("number") % per_batch).alias("place"))


def pack_texts(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", memory: float = 1.0) -> DataFrame:
    """``pack`` by the tokens of each text; the model defaults to the 32k piece model in ``TOKENIZER_DIR``."""
    return pack(count_tokens(docs, model_path or default_model(), id_col, memory=memory), F.col("n_tokens"))


def document_batches(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Batches of all documents by their length in tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"), model_path)
