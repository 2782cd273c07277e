"""Jobs over the newsgroup corpus table (``newsposts``: ``path, content``).

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/newsposts.parquet``.
Stop words, IDF and class statistics are always fitted on the chosen
training files ``C`` before any narrower filter is applied.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.functions.hashing import DEFAULT_DIM
from corvina.functions.text import path_part
from corvina.llm.tables import materialize as saved_table
from corvina.operators import bayes as NB
from corvina.operators import posts as P
from corvina.operators import text as T
from corvina.operators import tfidf as V
from corvina.operators.lines import partition_profile
from corvina.operators.similarity import similar_pairs, top_similar
from corvina.operators.word_pairs import adjacent_pairs, associated_pairs
from corvina.session import scratch_path
from corvina.sources.corpus import training_posts, with_path_parts
from corvina.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_GROUP = "rec.sport.curling"
STOPWORD_K = 20


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "newsposts")


def train_docs(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    """``path, group_name, text`` of the training files (of one group if given)."""
    c = training_posts(posts(spark, data_dir), group)
    return with_path_parts(c).select("path", "group_name", F.col("content").alias("text"))


@dataclass
class TfidfModel:
    """A corpus's stop words, document count and hashed TF-IDF rows."""

    stopwords: list[str]
    n_docs: int
    tf: DataFrame
    idf: DataFrame
    weights: DataFrame
    dim: int | None


def fit_tfidf(docs: DataFrame, k: int = STOPWORD_K, dim: int | None = DEFAULT_DIM,
              keep: tuple[str, ...] = ("path",), materialize: bool = False) -> TfidfModel:
    """Fit stop words and IDF on ``docs`` and weight its documents.

    Two small driver round trips happen here: the ``k`` stop words and the
    document count.  With ``materialize`` the term frequencies are
    written as a table into the shared scratch folder, so jobs that use the
    IDF and the weights several times (norms, probe vectors, self joins,
    scoring) tokenize the text once and survive lost executors without
    recomputing it.
    """
    stop = T.stopword_list(docs, k)
    n_docs = docs.count()
    # Texts are smaller than their terms: once dealt by document, they are counted without another shuffle, and
    # the rows of a document stay together, which makes the table small.
    dealt = docs.repartition(keep[0]) if materialize else docs
    tf = V.term_frequencies(T.explode_tokens(dealt, stop, keep=keep), dim, keep)
    if materialize:
        tf = saved_table(tf, "term-frequencies")
    idf = V.idf_fit(tf, n_docs)
    weights = V.tfidf(tf, idf, n_docs, dim, keep)
    return TfidfModel(stop, n_docs, tf, idf, weights, dim)


# ---------------------------------------------------------------- word lists

def word_counts(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    """Occurrences of every lower-cased word piece across the training corpus."""
    return T.word_counts(train_docs(spark, data_dir, group))


def corpus_stopwords(spark: SparkSession, data_dir: str, group: str | None = None,
                     k: int = STOPWORD_K, drop_digits: bool = False) -> DataFrame:
    """The ``k`` most frequent pieces of the training corpus: its stop words."""
    return T.corpus_stopwords(train_docs(spark, data_dir, group), k, drop_digits=drop_digits)


def rare_tokens(spark: SparkSession, data_dir: str, group: str | None = None,
                by: str = "length") -> DataFrame:
    """Pieces shorter than two characters (or seen once), which the tokenizer drops."""
    return T.rare_tokens(train_docs(spark, data_dir, group), by)


def group_vocabulary_size(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                          k: int = 100) -> DataFrame:
    """One group's vocabulary without its ``k`` most frequent digit-free pieces and short pieces."""
    return T.filtered_vocabulary(train_docs(spark, data_dir, group), k)


def write_stopwords_text(spark: SparkSession, data_dir: str, output: str | None = None,
                         group: str = DEFAULT_GROUP, k: int = STOPWORD_K) -> DataFrame:
    """Derive a group's ``k`` stop words and save them as a text folder, one per line.

    The folder is overwritten on every run.  The returned rows are read back
    from the folder's terms joined to their counts.
    """
    from corvina.session import scratch_path

    out = output or scratch_path(spark, "stopwords")
    stop = T.corpus_stopwords(train_docs(spark, data_dir, group), k).select("term", "n")
    stop.select("term").coalesce(1).write.mode("overwrite").text(out)
    written = spark.read.text(out).select(F.col("value").alias("term"))
    return written.join(stop, "term", "inner").select("term", "n")


def tokenize_documents(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    """Each training file's ordered token list without digits, stop words and short pieces."""
    docs = train_docs(spark, data_dir, group)
    stop = T.stopword_list(docs)
    return T.token_arrays(docs, stop)


def top_terms_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of each newsgroup, stop words from the whole corpus."""
    docs = train_docs(spark, data_dir)
    stop = T.stopword_list(docs)
    tokens = T.explode_tokens(docs, stop, keep=("group_name",))
    return T.top_terms_per_group(tokens, k)


def group_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training files per group folder, largest first."""
    return T.docs_per_group(train_docs(spark, data_dir))


# ------------------------------------------------------------------- TF-IDF

def term_frequencies(spark: SparkSession, data_dir: str, group: str | None = None,
                     dim: int | None = DEFAULT_DIM) -> DataFrame:
    """Hashed term frequencies: one row per training file and occupied bucket."""
    docs = train_docs(spark, data_dir, group)
    stop = T.stopword_list(docs)
    return V.term_frequencies(T.explode_tokens(docs, stop), dim)


def idf_weights(spark: SparkSession, data_dir: str, group: str | None = None,
                dim: int | None = DEFAULT_DIM) -> DataFrame:
    """Inverse document frequency of every feature seen in the training files."""
    return fit_tfidf(train_docs(spark, data_dir, group), dim=dim).idf


def tfidf_weights(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                  dim: int | None = DEFAULT_DIM) -> DataFrame:
    """TF-IDF rows ``path, feature, tf, weight`` of one group's training files."""
    return fit_tfidf(train_docs(spark, data_dir, group), dim=dim).weights


def similar_documents(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                      probe: str | None = None, k: int = 3,
                      dim: int | None = DEFAULT_DIM) -> DataFrame:
    """The ``k`` files of a group most similar to ``probe`` by TF-IDF cosine, the probe included.

    Without a probe the group's first path is used.  A probe outside the
    group's training files is an error.  NULL cosines rank last and ties
    go to the smaller path; the rank key is rounded to 12 places so that
    summation order cannot reorder equal scores.
    """
    docs = train_docs(spark, data_dir, group)
    if probe is None:
        first = docs.agg(F.min("path").alias("p")).first()
        probe = first["p"] if first else None
    if probe is None or docs.where(F.col("path") == probe).limit(1).count() == 0:
        raise ValueError(f"probe {probe!r} is not a training file of group {group!r}")
    model = fit_tfidf(docs, dim=dim, materialize=True)
    scored = V.cosine_to_probe(model.weights, docs, probe)
    top = scored.orderBy(F.round("cosine", 12).desc_nulls_last(), F.col("path").asc()).limit(k)
    w = Window.orderBy(F.round("cosine", 12).desc_nulls_last(), F.col("path").asc())
    return top.select("path", "cosine", F.row_number().over(w).cast("int").alias("rnk"))


def similar_documents_all(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                          k: int = 3, dim: int | None = DEFAULT_DIM) -> DataFrame:
    """For every training file of a group (``*`` for all), its ``k`` most similar other files."""
    model = fit_tfidf(train_docs(spark, data_dir, group), dim=dim, materialize=True)
    return top_similar(model.weights, k).drop("n_shared")


def similar_documents_threshold(spark: SparkSession, data_dir: str, group: str = "*", threshold: float = 0.5,
                                dim: int | None = DEFAULT_DIM) -> DataFrame:
    """Near-duplicate report: all pairs of training files with a TF-IDF cosine of at least ``threshold``.

    Cross-posts between groups are pairs, too.  A file without any weight is in none.
    """
    model = fit_tfidf(train_docs(spark, data_dir, group), dim=dim, materialize=True)
    return similar_pairs(model.weights, threshold)


def pair_cosine(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None,
                group: str | None = None, dim: int | None = DEFAULT_DIM) -> DataFrame:
    """TF-IDF cosine for a table of ``a, b`` path pairs over the training files.

    The default pairs join each file to the next path of its group, found
    by a range-partitioned neighbour search rather than a per-group window.
    """
    from corvina.operators.ordering import next_in_group

    docs = train_docs(spark, data_dir, group)
    model = fit_tfidf(docs, dim=dim, materialize=True)
    if pairs is None:
        pairs = (next_in_group(docs.select("group_name", "path"), "group_name", "path", "b")
                 .where(F.col("b").isNotNull()).select(F.col("path").alias("a"), "b"))
    return V.pair_cosine(model.weights, pairs)


def sampled_pair_cosine(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                        fraction: float = 0.1, seeds: tuple[int, int] = (42, 43),
                        dim: int | None = DEFAULT_DIM) -> DataFrame:
    """Cosine between the first files of two with-replacement samples of a group.

    Stop words and IDF come from all training files.  A sample that comes
    out empty is drawn again with the seed moved on by 1000; only the sampled
    paths reach the driver.  A group without files is an error.
    """
    docs = train_docs(spark, data_dir)
    members = docs.where(F.col("group_name") == group).select("path")

    if fraction <= 0 or members.isEmpty():
        raise ValueError(f"group {group!r} has no files to sample")

    def first_of_sample(seed: int) -> str:
        while not (row := members.sample(True, fraction, seed).take(1)):
            seed += 1000
        return row[0]["path"]

    a, b = (first_of_sample(s) for s in seeds)
    model = fit_tfidf(docs, dim=dim, materialize=True)
    pairs = spark.createDataFrame([(a, b)], "a string, b string")
    return V.pair_cosine(model.weights, pairs)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent word pieces of the whole corpus with their counts.

    Counting is a map-side-combined aggregation whose hash tables spill
    under memory pressure, so memory stays bounded per task; the counts it
    returns are exact, which is within any stated error bound.
    """
    docs = posts(spark, data_dir).select(F.col("content").alias("text"))
    return T.top_terms(T.word_counts(docs), k).select("term", F.col("n").alias("est"))


# ------------------------------------------------------------------- models

def _training_weights(spark: SparkSession, data_dir: str, dim: int):
    docs = train_docs(spark, data_dir)
    model = fit_tfidf(docs, dim=dim, keep=("path", "group_name"), materialize=True)
    return docs, model


def newsgroup_naive_bayes(spark: SparkSession, data_dir: str, smoothing: float = 0.1,
                          dim: int = DEFAULT_DIM, output: str | None = None) -> DataFrame:
    """Multinomial Naive Bayes (smoothing 0.1) on TF-IDF rows, the group folder as the class.

    Returns the model as rows: each class and observed feature, plus one
    NULL-feature row per class holding the default for unseen features.
    The rows are kept as a table in ``output`` (by default in the shared
    scratch folder), from which ``naive_bayes_classify`` can score later, and
    the rows per input partition are logged.
    """
    docs, model = _training_weights(spark, data_dir, dim)
    log.info("rows per partition: %s", [tuple(r) for r in partition_profile(docs).collect()])
    nb = NB.fit(model.weights, docs.select("path", "group_name"), dim, smoothing)
    output = output or scratch_path(spark, "naive-bayes")
    NB.model_rows(nb).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def naive_bayes_classify(spark: SparkSession, data_dir: str, smoothing: float = 0.1,
                         dim: int = DEFAULT_DIM, saved_model: str | None = None) -> DataFrame:
    """Classify test-split files with the model fitted on the training split.

    Test files use the training stop words and IDF; features unseen in
    training weigh ``tf * ln(N + 1)``.  ``saved_model`` names a table that
    ``newsgroup_naive_bayes`` has kept; without it the model is fitted here.
    """
    docs, model = _training_weights(spark, data_dir, dim)
    if saved_model:
        nb = NB.from_rows(spark.read.parquet(saved_model))
    else:
        nb = NB.fit(model.weights, docs.select("path", "group_name"), dim, smoothing)
    test = training_posts(posts(spark, data_dir), prefix="/corpus/news/test/") \
        .select("path", F.col("content").alias("text"))
    test_tf = V.term_frequencies(T.explode_tokens(test, model.stopwords), dim)
    test_w = V.tfidf(test_tf, model.idf, model.n_docs, dim)
    return NB.classify(nb, test_w, test)


def newsgroup_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the Naive Bayes classifier for each group, over all test files."""
    judged = naive_bayes_classify(spark, data_dir) \
        .select(path_part("path", -2).alias("group_name"), "predicted")
    sides = judged.select(F.explode(F.array(
        F.struct("group_name", F.lit(1).alias("is"), F.lit(0).alias("said"), F.lit(0).alias("both")),
        F.struct(F.col("predicted").alias("group_name"), F.lit(0).alias("is"), F.lit(1).alias("said"),
                 (F.col("group_name") == F.col("predicted")).cast("int").alias("both")))).alias("s"))
    counts = sides.groupBy("s.group_name").agg(
        F.sum("s.is").alias("n_files"), F.sum("s.said").alias("n_predicted"), F.sum("s.both").alias("n_correct"))
    correct = F.col("n_correct")
    return counts.select(
        "*", F.try_divide(correct, "n_predicted").alias("precision"), F.try_divide(correct, "n_files").alias("recall"),
        (2 * correct / (F.col("n_files") + F.col("n_predicted"))).alias("f1"))


def _sport_sentences(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """The groups' token lists, written as a table, since fitting and counting read them several times."""
    docs = train_docs(spark, data_dir, group)
    return saved_table(T.token_arrays(docs, T.stopword_list(docs)), "sentences")


def word2vec_vectors(spark: SparkSession, data_dir: str, group: str = "rec.sport.*",
                     min_count: int = 5) -> DataFrame:
    """100-dimensional skip-gram vectors of every token seen at least 5 times in the sport groups."""
    from corvina.operators import embeddings as E

    sentences = _sport_sentences(spark, data_dir, group)
    vectors = E.fit_word2vec(sentences, min_count=min_count)
    counts = E.token_counts(sentences, min_count=min_count)
    return counts.join(vectors, "word").select("word", "n", "vector")


def word2vec_synonyms(spark: SparkSession, data_dir: str, word: str | None = None,
                      k: int = 10, group: str = "rec.sport.*") -> DataFrame:
    """The ``k`` words nearest ``word`` in the sport groups' embeddings.

    Without a word, the most frequent kept word is used.
    """
    from corvina.operators import embeddings as E

    sentences = _sport_sentences(spark, data_dir, group)
    vectors = E.fit_word2vec(sentences)
    if word is None:
        top = E.token_counts(sentences).join(vectors.select("word"), "word") \
            .orderBy(F.col("n").desc(), F.col("word").asc()).limit(1).collect()
        if not top:
            raise ValueError("the vocabulary is empty")
        word = top[0]["word"]
    return E.nearest_words(vectors, word, k)


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender, subject, organization and own text of every post, so that models don't learn from headers and quotes."""
    return P.parse_posts(posts(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str, least: int = 5, score: float = 10.83) -> DataFrame:
    """Token pairs that follow each other in the training files far more often than chance."""
    pairs = adjacent_pairs(tokenize_documents(spark, data_dir))
    saved = scratch_path(spark, "word-pairs")
    pairs.write.parquet(saved)
    return associated_pairs(spark.read.schema(pairs.schema).parquet(saved), least, score)


# ------------------------------------------------------- equivalent SQL
# Plain SQL statements of what several jobs return, over the ``newsposts``
# table, used to check the jobs in tests.  Features are terms here only
# where a job's output does not depend on the hash.

def _pieces_sql(where: str) -> str:
    """CTEs ``c`` (files), ``s`` and ``p`` (one row per lower-cased piece)."""
    return f"""
c AS (SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS group_name, content AS text
      FROM newsposts WHERE {where}),
s AS (SELECT path, group_name, text, regexp_replace(text, '[^A-Za-z0-9_]+$', '') AS st FROM c),
p AS (SELECT path, group_name, lower(unnest(CASE WHEN text <> '' AND st = '' THEN []::VARCHAR[]
             ELSE regexp_split_to_array(st, '[^A-Za-z0-9_]+') END)) AS term FROM s)"""


TRAIN_WHERE = "starts_with(path, '/corpus/news/train/')"
CURLING_WHERE = "starts_with(path, '/corpus/news/train/rec.sport.curling/')"

WORD_COUNTS_SQL = f"WITH {_pieces_sql(TRAIN_WHERE)} SELECT term, count(*) AS n FROM p GROUP BY term"

CORPUS_STOPWORDS_SQL = f"""WITH {_pieces_sql(TRAIN_WHERE)}
SELECT term, n, CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rnk
FROM (SELECT term, count(*) AS n FROM p GROUP BY term) QUALIFY rnk <= 20"""

RARE_TOKENS_SQL = f"""WITH {_pieces_sql(TRAIN_WHERE)}
SELECT term, count(*) AS n FROM p WHERE length(term) < 2 GROUP BY term"""

GROUP_VOCABULARY_SQL = f"""WITH {_pieces_sql(CURLING_WHERE)},
counts AS (SELECT term, count(*) AS n FROM p WHERE NOT regexp_matches(term, '[0-9]') GROUP BY term),
top AS (SELECT term FROM counts ORDER BY n DESC, term LIMIT 100)
SELECT term, n FROM counts WHERE term NOT IN (SELECT term FROM top) AND length(term) >= 2"""

CURLING_STOPWORDS_SQL = f"""WITH {_pieces_sql(CURLING_WHERE)}
SELECT term, count(*) AS n FROM p GROUP BY term ORDER BY n DESC, term LIMIT 20"""

GROUP_DOC_COUNTS_SQL = f"""WITH {_pieces_sql(TRAIN_WHERE)}
SELECT group_name, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, group_name) AS INTEGER) AS rnk
FROM c GROUP BY group_name"""

TOP_TERMS_PER_GROUP_SQL = f"""WITH {_pieces_sql(TRAIN_WHERE)},
stop AS (SELECT term FROM p GROUP BY term ORDER BY count(*) DESC, term LIMIT 20),
tok AS (SELECT group_name, term FROM p WHERE NOT regexp_matches(term, '[0-9]') AND length(term) >= 2
        AND term NOT IN (SELECT term FROM stop)),
counts AS (SELECT group_name, term, count(*) AS n FROM tok GROUP BY group_name, term)
SELECT group_name, term, n, CAST(row_number() OVER (PARTITION BY group_name ORDER BY n DESC, term) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 10"""

APPROX_TOP_TERMS_SQL = f"""WITH {_pieces_sql("true")}
SELECT term, count(*) AS est FROM p GROUP BY term ORDER BY est DESC, term LIMIT 100"""

WORD_PAIRS_SQL = f"""WITH {_pieces_sql(TRAIN_WHERE)},
stop AS (SELECT list(term) AS stopped FROM (SELECT term FROM p GROUP BY term ORDER BY count(*) DESC, term LIMIT 20)),
pieces AS (SELECT list_transform(CASE WHEN text <> '' AND st = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(st, '[^A-Za-z0-9_]+') END, lambda x: lower(x)) AS arr FROM s),
tokens AS (SELECT list_filter(arr, lambda x: NOT regexp_matches(x, '[0-9]') AND length(x) >= 2
                              AND NOT list_contains(stopped, x)) AS t FROM pieces, stop),
pairs AS (SELECT a, b, count(*) AS n FROM (SELECT unnest(t[1:len(t) - 1]) AS a, unnest(t[2:]) AS b FROM tokens
          WHERE len(t) > 1) GROUP BY a, b),
sums AS (SELECT a, b, n::DOUBLE AS n, sum(n) OVER (PARTITION BY a)::DOUBLE AS f, sum(n) OVER (PARTITION BY b)::DOUBLE AS s,
                sum(n) OVER ()::DOUBLE AS total FROM pairs),
cells AS (SELECT *, unnest([n, f - n, s - n, total - f - s + n]) AS o,
                 unnest([f * s, f * (total - s), (total - f) * s, (total - f) * (total - s)]) / total AS e
          FROM sums WHERE n >= 5 AND n * total > f * s)
SELECT a, b, n::BIGINT AS n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells GROUP BY a, b, n HAVING score >= 10.83"""

PARSE_POSTS_SQL = r"""WITH split AS (
    SELECT path, string_split(CASE WHEN ends_with(content, chr(10)) THEN left(content, length(content) - 1)
                                   ELSE content END, chr(10)) AS lines FROM newsposts),
ends AS (
    SELECT *, regexp_matches(lines[1], '^[A-Za-z0-9-]+:') AS headed, coalesce(list_position(lines, ''), 0) AS gap FROM split),
parts AS (
    SELECT path, CASE WHEN NOT headed THEN [] WHEN gap = 0 THEN lines ELSE lines[1:gap - 1] END AS header,
           CASE WHEN NOT headed THEN lines WHEN gap = 0 THEN [] ELSE lines[gap + 1:] END AS body FROM ends),
signed AS (SELECT *, coalesce(list_position(list_reverse(body), '-- '), 0) AS signature FROM parts)
SELECT path, trim(substr(list_filter(header, lambda x: lower(x) LIKE 'from:%')[1], 6), ' ' || chr(9)) AS sender,
       trim(substr(list_filter(header, lambda x: lower(x) LIKE 'subject:%')[1], 9), ' ' || chr(9)) AS subject,
       trim(substr(list_filter(header, lambda x: lower(x) LIKE 'organization:%')[1], 14), ' ' || chr(9)) AS organization,
       array_to_string(list_filter(CASE WHEN signature = 0 THEN body ELSE body[1:len(body) - signature] END,
                                   lambda x: NOT starts_with(x, '>')), chr(10)) AS text
FROM signed"""
