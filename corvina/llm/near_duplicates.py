"""Groups of near-duplicate documents by SimHash distance.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits.  Testing all pairs is out of the question, so the search
narrows in three steps, none of which can lose a link:

1. The fingerprint is cut into ``max_bits + 2`` blocks.  Two fingerprints within
   the limit agree on at least two whole blocks, so only those sharing a pair of
   blocks (a bucket) are compared.
2. Every fingerprint carries a table of its distances to fixed reference
   fingerprints (pivots).  By the triangle inequality, two fingerprints whose
   distances to any one pivot differ by more than ``max_bits`` cannot be linked.
3. The bits in which the survivors differ are counted.

Equal fingerprints are folded into one before the search.  Large groups of near
copies fill whole buckets: those are cut into parts of bounded size, every two
parts meet in one task, and the task returns a spanning forest of their links
rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.components import connected_components
from corvina.llm.simhash import simhash
from corvina.llm.tables import materialize
from corvina.sources.tables import read_table

#: Reference fingerprints whose distances are kept with each fingerprint.
PIVOTS = [xxhash.xxh64_intdigest(str(i)) for i in range(16)]
#: Buckets up to this size are joined with themselves; larger ones go through parts of this size.
PART_ROWS = 2048


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``(doc_id, bits)`` for every row: the SimHash of its whole text as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, bits long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Near-duplicate group of every document: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.  Null and
    empty texts have fingerprint zero and are linked like any other.  A row
    without an id gets the component of its fingerprint, which is null if no
    row with an id has it.  Repeated rows each get their row.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(simhash_links(distinct, max_bits))
    component = distinct.join(groups, F.col("first_id") == F.col("node"), "left") \
        .select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(materialize(component, "fingerprint-groups"), "bits") \
        .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all of ``distinct`` (bits, first_id) within ``max_bits`` bits.

    Small buckets give every link, large ones a spanning forest of theirs:
    the connected components are those of all links.
    """
    rows = distinct.where("first_id is not null").select(
        "bits", "first_id", *_pivot_tables(), F.posexplode(F.array(*_block_pairs(max_bits))).alias("pair", "block"))
    sizes = materialize(rows.groupBy("pair", "block").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = materialize(rows.join(sizes, ["pair", "block"]), "bucket-members")
    small = members.where(F.col("n") <= PART_ROWS)
    x, y = small.alias("x"), small.alias("y")
    pairs = x.join(y, (F.col("x.pair") == F.col("y.pair")) & (F.col("x.block") == F.col("y.block"))
                   & (F.col("x.bits") < F.col("y.bits")) & _pivots_allow(max_bits)
                   & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits))
    return pairs.select(F.col("x.first_id").alias("a"), F.col("y.first_id").alias("b")) \
        .union(_links_of_large(members.where(F.col("n") > PART_ROWS), max_bits))


def _block_pairs(max_bits: int) -> list[Column]:
    """The fingerprint reduced to each choice of two of its ``max_bits + 2`` blocks."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [F.col("bits").bitwiseAND(F.lit(_signed(a | b))) for a, b in combinations(masks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _pivot_tables() -> list[Column]:
    """The distances to the pivots, eight to a long with a byte for each."""
    def packed(pivots: list[int]) -> Column:
        parts = [F.shiftleft(F.bit_count(F.col("bits").bitwiseXOR(F.lit(_signed(p)))).cast("long"), 8 * i)
                 for i, p in enumerate(pivots)]
        return reduce(lambda a, b: a.bitwiseOR(b), parts)

    return [packed(PIVOTS[:8]).alias("near0"), packed(PIVOTS[8:]).alias("near1")]


def _pivots_allow(max_bits: int) -> Column:
    """Whether no pivot's distances differ by more than ``max_bits``."""
    def one(table: str, i: int) -> Column:
        x, y = (F.shiftright(F.col(f"{side}.{table}"), 8 * i).bitwiseAND(F.lit(127)) for side in "xy")
        return F.abs(x - y) <= max_bits

    return reduce(lambda a, b: a & b, [one(t, i) for t in ("near0", "near1") for i in range(8)])


def _links_of_large(members: DataFrame, max_bits: int) -> DataFrame:
    """A spanning forest of the links inside each large bucket, from tasks of two parts each."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("bits")
        a, b = spanning_links(part["bits"].to_numpy(), max_bits)
        ids = part["first_id"].to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    parts = F.ceil(F.col("n") / PART_ROWS)
    kind = members.schema["first_id"].dataType.simpleString()
    return members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("bits"), F.col("parts"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .select("pair", "block", "bits", "first_id", F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high")) \
        .groupBy("pair", "block", "low", "high").applyInPandas(run, f"a {kind}, b {kind}")


def spanning_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of links that connect what all links between ``bits`` connect.

    Walks from each fingerprint to those not yet reached, so that a close
    group is left after few comparisons.  The pivot table is sorted by its
    first distance: only a narrow run of it can hold neighbours.
    """
    bits = bits.view(np.uint64)
    table = np.stack([np.bitwise_count(bits ^ np.uint64(p)) for p in PIVOTS[:4]]).astype(np.int8)
    left = np.argsort(table[0], kind="stable")
    found: list[tuple[int, int]] = []
    while len(left):
        walk, left = [int(left[0])], left[1:]
        while walk and len(left):
            x = walk.pop()
            lo, hi = np.searchsorted(table[0][left], [table[0][x] - max_bits, table[0][x] + max_bits + 1])
            near = left[lo:hi]
            near = near[(np.abs(table[1:, near] - table[1:, x:x + 1]) <= max_bits).all(axis=0)]
            near = near[np.bitwise_count(bits[near] ^ bits[x]) <= max_bits]
            if len(near):
                found += [(x, int(y)) for y in near]
                walk += near.tolist()
                left = left[~np.isin(left, near)]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The row of ``docs`` with the smallest id of each near-duplicate group, with all its columns.

    Of rows repeated under that id, one stays.  Rows without an id stay
    unless a row with one is in their group.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = materialize(groups.where("doc_id = component_id").select(F.col("component_id").alias("__id")).distinct(),
                       "group-representatives")
    named = docs.join(kept, F.col(id_col) == F.col("__id"), "left_semi").dropDuplicates([id_col])
    nameless = docs.where(F.col(id_col).isNull())
    return named.union(nameless) if docs.schema[id_col].nullable and not nameless.isEmpty() else named


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, to keep one document of each."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
