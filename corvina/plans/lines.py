"""Jobs over lines and whole files of the corpus table.

The lines of a file are its content split at newline characters; a final
newline adds no line and an empty file has none.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.operators import lines as L
from corvina.operators.word_index import search_phrase, write_word_index
from corvina.session import scratch_path
from corvina.sources.corpus import training_posts, with_path_parts
from corvina.sources.tables import read_table

log = logging.getLogger(__name__)


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, value`` for every line of every corpus file."""
    return L.explode_lines(read_table(spark, data_dir, "newsposts"))


def grep_post_lines(spark: SparkSession, data_dir: str, needle: str = "contain") -> DataFrame:
    """Lines of the corpus containing ``needle`` (literal, case-sensitive), as a plain grep."""
    return L.grep_lines(corpus_lines(spark, data_dir), needle)


def substring_line_counts(spark: SparkSession, data_dir: str,
                          needles: tuple[str, ...] = ("Apache License", "h"),
                          min_partitions: int = 5) -> DataFrame:
    """Lines containing each needle, every needle counted in the same single scan.

    The lines are spread over at least ``min_partitions`` partitions (a
    large input already is); the count after a 3-way repartition is logged.
    """
    lines = L.ensure_min_partitions(corpus_lines(spark, data_dir), min_partitions)
    _, parts = L.rebalance(lines, 3)
    log.info("lines read in %d partitions; %d after repartition(3)", lines.rdd.getNumPartitions(), parts)
    return L.match_counts(lines, list(needles))


def word_length_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus line as the vector of its space-separated word lengths."""
    return L.word_length_vectors(corpus_lines(spark, data_dir))


def rebalance_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Repartition the corpus lines into ``n`` partitions; report the count and the lines kept."""
    out, parts = L.rebalance(corpus_lines(spark, data_dir), n)
    return out.agg(F.lit(parts).cast("int").alias("partitions"), F.count(F.lit(1)).alias("lines"))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty partition of the training files as the scan lays them out."""
    return L.partition_profile(training_posts(read_table(spark, data_dir, "newsposts")))


def posts_by_path(spark: SparkSession, data_dir: str, needle: str = "curling") -> DataFrame:
    """Corpus files whose full path contains ``needle``."""
    return read_table(spark, data_dir, "newsposts").where(F.col("path").contains(needle)) \
        .select("path", "content")


def lookup_post(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Every corpus file with the bare file name ``name``, across groups and splits.

    Without a name, the smallest name shared by several paths is looked up,
    or the first path's name when no name repeats.
    """
    posts = read_table(spark, data_dir, "newsposts")
    if name is None:
        rep = repeated_post_names(spark, data_dir).agg(F.min("post_name").alias("n")).first()
        name = rep["n"] if rep and rep["n"] is not None else \
            with_path_parts(posts).agg(F.min("post_name").alias("n")).first()["n"]
    return posts.where(F.element_at(F.split("path", "/"), -1) == F.lit(name)).select("path", "content")


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Training files drawn with replacement at ``fraction`` with a fixed seed."""
    c = training_posts(read_table(spark, data_dir, "newsposts"))
    return c.sample(withReplacement=True, fraction=fraction, seed=seed).select("path", "content")


def repeated_post_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare file names used by more than one path, with their groups and whether contents agree.

    Names are counted first without the contents; only files whose name
    repeats are then brought together to compare contents byte for byte.
    """
    posts = with_path_parts(read_table(spark, data_dir, "newsposts"))
    repeated = (posts.groupBy("post_name").agg(F.count(F.lit(1)).alias("n_paths"))
                .where(F.col("n_paths") >= 2))
    files = posts.join(repeated.select("post_name"), "post_name", "left_semi")
    agg = files.groupBy("post_name").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.sort_array(F.collect_set("group_name")).alias("groups"),
        (F.min("content") == F.max("content")).alias("same_content"))
    return agg


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = "Curling Society",
                  index: str | None = None) -> DataFrame:
    """The lines of the corpus in which ``phrase`` begins, found through a stored word index.

    Without ``index``, the corpus is indexed first, in the shared scratch
    folder; later searches give the logged path and read nothing else.
    """
    if index is None:
        index = scratch_path(spark, "word-index")
        write_word_index(read_table(spark, data_dir, "newsposts"), index)
        log.info("word index written to %s", index)
    return search_phrase(spark, index, phrase)


# ------------------------------------------------------- equivalent SQL
# Plain SQL statements of what the jobs return, over ``newsposts``.

LINES_CTE = """l AS (SELECT path, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no, unnest(arr) AS value
       FROM (SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(content, '\\n$', ''), chr(10)) END AS arr FROM newsposts))"""

GREP_POST_LINES_SQL = f"WITH {LINES_CTE} SELECT path, line_no, value FROM l WHERE contains(value, 'contain')"

SUBSTRING_LINE_COUNTS_SQL = f"""WITH {LINES_CTE}
SELECT 'Apache License' AS needle, count(*) FILTER (WHERE contains(value, 'Apache License')) AS n FROM l
UNION ALL SELECT 'h' AS needle, count(*) FILTER (WHERE contains(value, 'h')) AS n FROM l"""

REBALANCE_LINES_SQL = f"WITH {LINES_CTE} SELECT CAST(3 AS INTEGER) AS partitions, count(*) AS lines FROM l"

POSTS_BY_PATH_SQL = "SELECT path, content FROM newsposts WHERE contains(path, 'curling')"

_NAMES_CTE = """names AS (SELECT regexp_extract(path, '[^/]*$') AS post_name,
                 regexp_extract(path, '([^/]*)/[^/]*$', 1) AS group_name, path, content FROM newsposts)"""

REPEATED_POST_NAMES_SQL = f"""WITH {_NAMES_CTE}
SELECT post_name, count(*) AS n_paths, list_sort(list_distinct(list(group_name))) AS groups,
       min(content) = max(content) AS same_content
FROM names GROUP BY post_name HAVING count(*) >= 2"""

LOOKUP_POST_SQL = f"""WITH {_NAMES_CTE},
rep AS (SELECT min(post_name) AS n FROM (SELECT post_name FROM names GROUP BY post_name HAVING count(*) >= 2))
SELECT path, content FROM names
WHERE post_name = coalesce((SELECT n FROM rep), (SELECT min(post_name) FROM names))"""

PHRASE_SEARCH_SQL = f"""WITH {LINES_CTE},
w AS (SELECT path, line_no, value, generate_subscripts(arr, 1) AS pos, lower(unnest(arr)) AS word
      FROM (SELECT *, regexp_extract_all(value, '[A-Za-z0-9_]+') AS arr FROM l)),
n AS (SELECT *, lead(word) OVER (PARTITION BY path ORDER BY line_no, pos) AS following FROM w)
SELECT path, line_no, value AS line, count(*) AS n FROM n
WHERE word = 'curling' AND following = 'society' GROUP BY path, line_no, value"""
