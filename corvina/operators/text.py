"""Word pieces, stop words, vocabularies and token lists of a corpus.

A *piece* is what splitting at runs of non-word characters gives, lower-cased
(the empty piece and digit pieces included).  A *token* is a piece that
survives the tokenizer: no ASCII digit, at least two characters and not a
stop word.  Stop words are the corpus's own most frequent pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvina.functions.text import NON_WORD, split_at_runs, word_pieces


def explode_pieces(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece: the ``keep`` columns, ``pos`` and lower-cased ``term``."""
    exploded = docs.select(*keep, F.posexplode(split_at_runs(text_col, NON_WORD)).alias("pos", "piece"))
    # Only the first and the last piece can be empty; dropping the last one as a row is faster than in the array.
    return exploded.where((F.col("pos") == 0) | (F.col("piece") != "")).select(*keep, "pos", F.lower("piece").alias("term"))


def word_counts(docs: DataFrame, text_col: str = "text", drop_digits: bool = False) -> DataFrame:
    """``term, n``: occurrences of every piece over all documents.

    The count aggregates partially on the map side, so a piece that makes
    up a large share of the corpus never concentrates raw rows in one task.
    """
    pieces = explode_pieces(docs, text_col)
    if drop_digits:
        pieces = pieces.where(~F.col("term").rlike("[0-9]"))
    return pieces.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``term, n`` with the largest ``n``, ties by ascending term, ranked 1..k.

    ``orderBy`` next to ``limit`` plans as a bounded top-k
    (``TakeOrderedAndProject``): each task keeps only ``k`` rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    return top.withColumn("rnk", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("term").asc())).cast("int"))


def corpus_stopwords(docs: DataFrame, k: int = 20, text_col: str = "text",
                     drop_digits: bool = False) -> DataFrame:
    """``term, n, rnk``: the ``k`` most frequent pieces of the corpus."""
    return top_terms(word_counts(docs, text_col, drop_digits), k)


def stopword_list(docs: DataFrame, k: int = 20, text_col: str = "text") -> list[str]:
    """The stop words as a Python list; at most ``k`` values reach the driver."""
    return [r["term"] for r in corpus_stopwords(docs, k, text_col).select("term").collect()]


def rare_tokens(docs: DataFrame, by: str = "length", text_col: str = "text") -> DataFrame:
    """``term, n``: pieces shorter than two characters, or (``by="count"``) seen once."""
    counts = word_counts(docs, text_col)
    if by == "length":
        return counts.where(F.length("term") < 2)
    if by == "count":
        return counts.where(F.col("n") == 1)
    raise ValueError(f"by must be 'length' or 'count', not {by!r}")


def is_token(piece: Column, stopwords: list[str]) -> Column:
    """True for a piece the tokenizer keeps."""
    # The search for digits costs most, so it comes last.
    keep = F.length(piece) >= 2
    if stopwords:
        keep = keep & ~piece.isin(stopwords)
    return keep & ~piece.rlike("[0-9]")


def token_arrays(docs: DataFrame, stopwords: list[str], text_col: str = "text",
                 keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """``keep`` columns plus ``tokens``: the document's tokens in text order, repeats kept.

    The stop list is bounded by its ``k`` and travels as a literal, so the
    filter runs row by row with no shuffle.
    """
    tokens = F.filter(word_pieces(text_col), lambda p: is_token(p, stopwords))
    return docs.select(*keep, tokens.alias("tokens"))


def explode_tokens(docs: DataFrame, stopwords: list[str], text_col: str = "text",
                   keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``term``."""
    pieces = explode_pieces(docs, text_col, keep)
    return pieces.where(is_token(F.col("term"), stopwords)).select(*keep, "term")


def filtered_vocabulary(docs: DataFrame, k: int = 100, text_col: str = "text") -> DataFrame:
    """``term, n``: digit-free pieces minus the ``k`` most frequent, minus pieces under 2 characters.

    The top ``k`` is bounded by ``k``, so it is broadcast into the anti join.
    """
    counts = word_counts(docs, text_col, drop_digits=True)
    top = top_terms(counts, k).select("term")
    return (counts.join(F.broadcast(top), "term", "left_anti")
            .where(F.length("term") >= 2))


def docs_per_group(docs: DataFrame, group_col: str = "group_name") -> DataFrame:
    """``group_name, n, rnk``: documents per group, largest first, ties by name."""
    counts = docs.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
    # One row per group: the ranking window sees only the aggregated groups.
    w = Window.orderBy(F.col("n").desc(), F.col(group_col).asc())
    return counts.withColumn("rnk", F.row_number().over(w).cast("int"))


def top_terms_per_group(tokens: DataFrame, k: int = 10, group_col: str = "group_name") -> DataFrame:
    """``group_name, term, n, rnk``: each group's ``k`` most frequent terms.

    ``row_number() <= k`` lets Spark insert a partial window-group limit
    before the shuffle, so each task forwards at most ``k`` terms per group.
    """
    counts = tokens.groupBy(group_col, "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group_col).orderBy(F.col("n").desc(), F.col("term").asc())
    return (counts.withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= k)
            .select(group_col, "term", "n", F.col("rnk").cast("int").alias("rnk")))
