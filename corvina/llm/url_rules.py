"""URL verdicts from host rules and from token combinations that go with labels.

A page's URL ends in the number of its document, and some documents have labels.
Frequent pattern mining finds which combinations of host and path tokens go with
good or bad documents, and the combinations that are frequent and reliable enough
decide the URLs that no host rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.tables import materialize
from corvina.sources.tables import read_table

#: (host, start of the path, verdict): a rule holds for its host and all subdomains, the longest one counts.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Mined combinations are sent to all executors up to this many; beyond, they are joined by a shuffle.
BROADCAST_RULES = 100_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null; of equally long ones, the first."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [(((host == h) | host.endswith(f".{h}")) & path.startswith(p), h + p, verdict) for h, p, verdict in ordered]
    return reduce(lambda rest, rule: F.when(rule[0], F.struct(F.lit(rule[1]).alias("rule"),
                                                              F.lit(rule[2]).alias("verdict"))).otherwise(rest),
                  reversed(fits), F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and segments of the path, numbers as ``#``."""
    labels = F.transform(F.split(host, "\\."), lambda t: F.concat(F.lit("host:"), t))
    segments = F.transform(F.split(path, "[/._-]+"), lambda t: F.concat(
        F.lit("path:"), F.regexp_replace(t, "[0-9]+", "#")))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda t: ~t.endswith(":")))


def document_number(path: Column) -> Column:
    """The number that is the last segment of a path, with or without a file extension; else null."""
    return F.regexp_extract(path, "/([0-9]+)(?:\\.[A-Za-z]+)?/?$", 1).try_cast("long")


def label_verdicts(labels: DataFrame) -> DataFrame:
    """``(doc_id, verdict)``: ``block`` for toxic or poor documents, ``allow`` for good ones that are not toxic.

    Of several labels of a document the worst counts; undecided documents are left out.
    """
    worst = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return worst.select("doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), "block")
                        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "allow").alias("verdict")) \
        .where("verdict is not null")


def stand_ins(labelled: DataFrame, min_support: float) -> DataFrame:
    """``(token, rep)`` for every frequent token of ``labelled`` (row, tokens): the least of those it always occurs with.

    Tokens that are always together, as in a long common path, would be mined
    in all their combinations, twice as many with each token.  One of them says the same.
    """
    held = labelled.select("row", F.explode("tokens").alias("token"))
    same = held.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("a"),
                                     F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b")) \
        .where(F.col("n") >= min_support * labelled.count())
    least = same.groupBy("n", "a", "b").agg(F.min("token").alias("rep"))
    return same.join(least, ["n", "a", "b"]).select("token", "rep")


def replaced(rows: DataFrame, key: str, column: str, reps: DataFrame) -> DataFrame:
    """``(key, reps)``: the distinct stand-ins of each row's tokens; rows without a frequent token are left out."""
    return rows.select(key, F.explode(column).alias("token")).join(reps, "token") \
        .groupBy(key).agg(F.sort_array(F.collect_set("rep")).alias("reps"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` from ``labelled`` (tokens, verdict).

    Of rules with the same verdict, those are left out that a part of their
    tokens implies with the same or more confidence: one token fewer is
    enough to test, as all parts of a frequent combination are frequent.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict=")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
        "confidence", "support").where(~F.exists("tokens", lambda t: t.startswith("verdict=")))
    found = materialize(found, "url-rules")
    shorter = found.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("part_confidence"))
    parts = found.where(F.size("tokens") > 1).withColumn("part", F.explode(F.transform(
        "tokens", lambda t: F.array_remove("tokens", t))))
    implied = parts.join(shorter, ["part", "verdict"]).where("part_confidence >= confidence").select("tokens", "verdict")
    return found.join(implied.distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, labels: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES, min_support: float = 0.01,
               min_confidence: float = 0.9, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    Tokens that always occur together on labelled pages count as one.
    Combinations are mined from all pages whose document is in ``labels``
    (doc_id, quality, toxic), also from those that a rule decides.
    A URL that no rule fits gets the verdict of the most confident mined
    combination whose tokens it all has (then the one with more support, then
    ``block``), or ``default``.  An inverted index leads from a URL's tokens to
    the combinations that have them.  Null URLs have neither host nor path.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules)) \
        .select("page_id", "host", "path", "fit.rule", "fit.verdict")
    labelled = urls.select(document_number(F.col("path")).alias("doc_id"), url_tokens(F.col("host"), F.col("path")).alias("tokens")) \
        .join(label_verdicts(labels), "doc_id").select("tokens", "verdict")
    labelled = materialize(labelled.withColumn("row", F.monotonically_increasing_id()), "labelled-urls")
    reps = materialize(stand_ins(labelled, min_support), "url-tokens")
    baskets = labelled.join(replaced(labelled, "row", "tokens", reps), "row", "left") \
        .select(F.coalesce("reps", F.array().cast("array<string>")).alias("tokens"), "verdict")
    kinds = materialize(urls.where("rule is null").select(url_tokens(F.col("host"), F.col("path")).alias("has")).distinct(),
                        "url-kinds")
    mined = materialize(mine_rules(baskets, min_support, min_confidence), "pruned-url-rules")
    # A combination stands in the index under one of its tokens, so that each URL meets it once.
    index = mined.withColumn("token", F.col("tokens")[F.size("tokens") - 1])
    if mined.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    best = replaced(kinds, "has", "has", reps).withColumn("token", F.explode("reps")).join(index, "token") \
        .where(F.size(F.array_except("tokens", "reps")) == 0) \
        .groupBy("has").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best")) \
        .select("has", F.col("best.verdict").alias("mined"))
    best = materialize(best, "url-kind-verdicts")
    return urls.withColumn("has", F.when(F.col("rule").isNull(), url_tokens(F.col("host"), F.col("path")))) \
        .join(best, "has", "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels"))
