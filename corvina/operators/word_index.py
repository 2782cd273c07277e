"""A stored index of the words of many files, and phrase search in it.

Words are runs of ASCII letters, digits and underscores, lower-cased; all else
separates them.  The index has a row for each word in each place of a file,
kept in folders by a hash of the word and sorted by word, so that a search
reads little more than the rows of its own words.  The lines are kept beside it, in
folders by a hash of the file's path, and a search reads those of the files it found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.operators.lines import explode_lines

WORD = "[A-Za-z0-9_]+"
#: Folders of the index, and of the lines.
FOLDERS = 64


def _folder(value: str | Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(FOLDERS)).cast("int")


def write_word_index(files: DataFrame, location: str, content_col: str = "content") -> None:
    """Index ``files`` (path and content) under ``location``, replacing what an earlier run wrote there.

    A word that is in a large share of all places is written by many tasks.
    """
    lines = explode_lines(files, content_col)
    words = lines.select("path", "line_no", F.regexp_extract_all("value", F.lit(WORD), F.lit(0)).alias("words"))
    earlier = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    places = words.where(F.size("words") > 0) \
        .withColumn("before", F.coalesce(F.sum(F.size("words")).over(earlier), F.lit(0))) \
        .select("path", "line_no", "before", F.posexplode("words").alias("place", "word")) \
        .select(F.lower("word").alias("word"), "path", (F.col("before") + F.col("place")).alias("place"), "line_no")
    order = ["folder", "word", "path", "place"]
    places.withColumn("folder", _folder("word")).repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("overwrite").partitionBy("folder").parquet(f"{location}/places")
    order = ["folder", "path", "line_no"]
    lines.withColumn("folder", _folder("path")).repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("overwrite").partitionBy("folder").parquet(f"{location}/lines")


def find_phrase(spark: SparkSession, location: str, phrase: str) -> DataFrame:
    """``path, line_no, n``: how often the phrase begins in a line, overlapping occurrences included.

    The phrase may go on in later lines.  Each place of one of its words votes
    for the place where the phrase would begin; where all words vote, it does.
    A phrase without words occurs nowhere.
    """
    words = [w.lower() for w in re.findall(WORD, phrase)]
    places = spark.read.schema("word string, path string, place long, line_no long, folder int") \
        .parquet(f"{location}/places")
    own = places.where(F.col("folder").isin([_folder(F.lit(w)) for w in set(words)]) & F.col("word").isin(words))
    offsets = F.coalesce(*[F.when(F.col("word") == w, F.array(*[F.lit(i) for i, v in enumerate(words) if v == w]))
                           for w in dict.fromkeys(words)], F.array().cast("array<int>"))
    votes = own.select("path", "place", "line_no", F.explode(offsets).alias("offset"))
    begins = votes.groupBy("path", (F.col("place") - F.col("offset")).alias("start")) \
        .agg(F.count("*").alias("votes"), F.min("line_no").alias("line_no")).where(F.col("votes") == len(words))
    return begins.groupBy("path", "line_no").agg(F.count("*").alias("n"))


def search_phrase(spark: SparkSession, location: str, phrase: str) -> DataFrame:
    """``path, line_no, line, n``: the lines in which the phrase begins, from the index at ``location``."""
    lines = spark.read.schema("path string, line_no long, value string, folder int").parquet(f"{location}/lines")
    found = find_phrase(spark, location, phrase).withColumn("folder", _folder("path"))
    return found.join(lines, ["folder", "path", "line_no"]).select("path", "line_no", F.col("value").alias("line"), "n")
