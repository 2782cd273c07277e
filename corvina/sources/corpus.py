"""The newsgroup-style corpus: one row per file with its path parts.

A corpus path looks like ``/corpus/news/<split>/<group>/<name>``.  The parent
folder is the class and the file name the bare key, which repeats when a
post is cross-posted to several groups, so the whole path is the key.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.functions.text import path_part

TRAIN_PREFIX = "/corpus/news/train/"


def with_path_parts(posts: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``split_name``, ``group_name`` and ``post_name`` derived from the path."""
    p = F.col(path_col)
    return (posts
            .withColumn("split_name", F.element_at(F.split(p, "/"), 4))
            .withColumn("group_name", path_part(p, -2))
            .withColumn("post_name", path_part(p, -1)))


def training_posts(posts: DataFrame, group: str | None = None,
                   prefix: str = TRAIN_PREFIX) -> DataFrame:
    """Files of the training split, optionally of one group or a ``*`` glob of groups.

    A plain prefix test is pushed into the parquet scan as a string-prefix
    filter, so only matching row groups are decoded.
    """
    p = F.col("path")
    if group is None or group == "*":
        return posts.where(p.startswith(prefix))
    if "*" in group:
        head = group.split("*", 1)[0]
        literal = re.sub(r"([\\%_])", r"\\\1", group)
        like = prefix + literal.replace("*", "%") + "/%"
        return posts.where(p.startswith(prefix + head) & p.like(like))
    return posts.where(p.startswith(f"{prefix}{group}/"))


def read_corpus_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read a folder tree of text files, one row per file with its whole text.

    ``root`` is the folder that holds the corpus tree and ``pattern`` a glob
    relative to it such as ``/corpus/news/train/*/*``.  The result carries
    the path below ``root`` and its parts.  Whole files are read, never
    lines; zero-byte files are skipped by the reader.
    """
    root = root.rstrip("/")
    raw = (spark.read.text(root + pattern, wholetext=True)
           .select(F.col("value").alias("text"),
                   F.col("_metadata.file_path").alias("file_path")))
    # The metadata path is a URI: decode it (a literal '+' stays a '+'),
    # drop the scheme, then keep the part below the root folder.
    decoded = F.url_decode(F.regexp_replace(F.col("file_path"), "\\+", "%2B"))
    local = F.regexp_replace(decoded, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "")
    root_local = re.sub("^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "", root)
    if not root_local.startswith("/"):
        root_local = "/" + root_local
    local = F.when(local.startswith("/"), local).otherwise(F.concat(F.lit("/"), local))
    path = F.substring(local, len(root_local) + 1, 1 << 30)
    out = raw.select(path.alias("path"), "text")
    return with_path_parts(out).select("path", "split_name", "group_name", "post_name", "text")
