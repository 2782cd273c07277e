"""Test items of a benchmark inside documents, found by MinHash containment.

An item is contained in a document that has at least ``threshold`` of the item's
distinct word shingles.  Plain MinHash cannot see a short item in a long document,
as their Jaccard similarity is next to nothing.  So items are partitioned by
size, and each partition has its own sketch length: the least hashes of an item,
one more than a contained item of this size can lack.  A document with none of
them cannot contain the item, however long it is; the others are verified by their
shingles themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.tables import materialize, text_key
from corvina.sources.tables import read_table

#: Sketches are sent to all executors up to this many hashes (about 50 MB); beyond, they are joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def _words(text: Column) -> Column:
    """Words of letters, in lower case, and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _shingles(words: Column, lengths: Sequence[int], each) -> Column:
    """``each`` of the runs of as many words as one of ``lengths`` says."""
    def runs(w: Column, n: int) -> Column:
        # A sequence that ended below its start would count down.
        last = F.greatest(F.size(w) - (n - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.when(F.size(w) >= n, each(F.slice(w, i, n))))

    # The one-element array hands the words to the inner function as a value, not as work to repeat.
    found = F.transform(F.array(words), lambda w: F.concat(*[runs(w, n) for n in lengths]))
    return F.filter(found[0], lambda s: s.isNotNull())


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                 threshold: float = 0.8, fewest_words: int = 1) -> DataFrame:
    """Every document that contains an item: ``(doc_id, item_id, n_shingles, containment)``.

    ``n_shingles`` counts the item's distinct shingles.  An item with fewer
    words than a shingle is one shingle of its own length, and is found
    wherever its words stand in a row; items with less than ``fewest_words``
    are not looked for.  Rows without an id
    and texts without words match nothing.  Rows repeated under one id are
    one document or item: the pair with the highest containment counts.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    worded = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item_id"),
                                                             _words(F.col(item_text_col)).alias("words")) \
        .where(F.size("words") >= max(fewest_words, 1))

    def of_item(each) -> Column:
        whole = F.when(F.size("words") < shingle_words, F.array(each(F.col("words"))))
        return F.array_distinct(F.coalesce(whole, _shingles(F.col("words"), [shingle_words], each)))

    items = materialize(worded.select(
        "item_id", F.least(F.size("words"), F.lit(shingle_words)).alias("run"), of_item(_joined).alias("shingles"),
        F.array_sort(of_item(F.xxhash64)).alias("hashes")).withColumn("n_shingles", F.size("shingles")), "items")
    # At most as many lengths as a shingle has words.
    lengths = sorted(r.run for r in items.select("run").distinct().collect()) or [shingle_words]
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))  # in the item's size partition
    sketch_size = (largest - F.ceil(largest * threshold - 1e-9) + 1).cast("int")
    sketches = materialize(items.select("item_id", F.explode(F.slice("hashes", F.lit(1), sketch_size)).alias("hash")),
                           "item-sketches")
    if sketches.count() <= BROADCAST_HASHES:
        sketches = F.broadcast(sketches)
    pairs = materialize(docs.select("doc_id", F.explode(_shingles(_words(F.col("text")), lengths, F.xxhash64)).alias("hash"))
                        .join(sketches, "hash").select("doc_id", "item_id").distinct(), "containment-candidates")
    suspects = materialize(pairs.select("doc_id").distinct(), "suspect-documents")
    texts = docs.join(suspects, "doc_id", "left_semi").select(
        "doc_id", _shingles(_words(F.col("text")), lengths, _joined).alias("held"))
    shared = F.size(F.array_intersect("shingles", "held")) / F.col("n_shingles")
    return texts.join(pairs, "doc_id").join(items.drop("hashes", "run"), "item_id") \
        .select("doc_id", "item_id", "n_shingles", shared.alias("containment")) \
        .where(F.col("containment") >= threshold - 1e-9) \
        .groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"),
                                          F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", fewest_words: int = 1) -> DataFrame:
    """``docs`` without the documents that contain an item, all other rows and columns as they are.

    Each text is judged for itself, so rows without an id, or with one that others share, are judged too.
    """
    key = text_key(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(key.alias("doc_id"), F.col(text_col).alias("text"))
    found = materialize(contaminated(texts, items, fewest_words=fewest_words)
                        .select(F.col("doc_id").alias("__text")).distinct(), "contaminated-texts")
    return docs.join(found, key == F.col("__text"), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
