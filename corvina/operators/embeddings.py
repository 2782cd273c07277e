"""Skip-gram word embeddings and nearest-word search.

Training uses ``pyspark.ml.feature.Word2Vec``; the vocabulary (words seen at
least ``min_count`` times) is built by Spark and the training runs in
partitions whose number follows the input.  Nearest words are computed as a distributed
scan of the vector table against one query vector.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_word2vec(sentences: DataFrame, tokens_col: str = "tokens", size: int = 100,
                 window: int = 5, min_count: int = 5, step: float = 0.025,
                 iterations: int = 1, seed: int = 42,
                 partition_tokens: int = 1_000_000) -> DataFrame:
    """``word, vector``: fitted embeddings as ``array<float>``.

    Each row's token list is one sentence, however long it is.  Training
    runs in a partition for every ``partition_tokens`` tokens.
    """
    length = F.size(tokens_col)
    longest, total = sentences.agg(F.max(length), F.sum(length)).first()
    w2v = Word2Vec(vectorSize=size, windowSize=window, minCount=min_count, stepSize=step,
                   maxIter=iterations, seed=seed, numPartitions=-(-(total or 1) // partition_tokens),
                   maxSentenceLength=max(1, longest or 1), inputCol=tokens_col, outputCol="_v")
    model = w2v.fit(sentences.select(tokens_col))
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def token_counts(sentences: DataFrame, tokens_col: str = "tokens", min_count: int = 5) -> DataFrame:
    """``word, n`` for tokens occurring at least ``min_count`` times."""
    return (sentences.select(F.explode(tokens_col).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def nearest_words(vectors: DataFrame, word: str, k: int = 10) -> DataFrame:
    """``word, similarity, rnk``: the ``k`` words closest to ``word`` by cosine, itself excluded.

    The query vector is one row joined to every vocabulary row; the top ``k``
    is a bounded ``orderBy`` + ``limit``.  An unknown word is an error.
    """
    query = vectors.where(F.col("word") == word).select(F.col("vector").alias("q"))
    if query.limit(1).count() == 0:
        raise ValueError(f"{word!r} is not in the vocabulary")
    norm = F.sqrt(_dot(F.col("vector"), F.col("vector")))
    qnorm = F.sqrt(_dot(F.col("q"), F.col("q")))
    sim = _dot(F.col("vector"), F.col("q")) / (norm * qnorm)
    scored = (vectors.where(F.col("word") != word).join(query, how="inner")
              .select("word", sim.alias("similarity")))
    top = scored.orderBy(F.col("similarity").desc(), F.col("word").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("similarity").desc(), F.col("word").asc())
    return top.withColumn("rnk", F.row_number().over(w).cast("int"))
