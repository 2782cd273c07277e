"""Parsing raw delimited lines into typed records, with a quarantine.

Each parser returns ``(valid, rejected)``: the typed rows and the input
lines that failed, with a ``reason``.  Both come from one projection of the
input, so valid plus rejected always equals the input lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvina.functions.text import comma_fields, trim_controls, trim_spaces_tabs

PLAY_LINE = "\\A[0-9]+ [0-9]+ [0-9]+\\z"
DECIMAL = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"
INTEGER = "\\A[+-]?[0-9]+\\z"


def _split(parsed: DataFrame, reason: Column, typed: list[Column]) -> tuple[DataFrame, DataFrame]:
    tagged = parsed.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).select(*typed)
    rejected = tagged.where(F.col("_reason").isNotNull()).select("value", F.col("_reason").alias("reason"))
    return valid, rejected


def parse_play_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_id, artist_id, plays`` from ``user artist plays`` lines.

    A line is valid when, after trailing spaces are removed, it is three runs
    of ASCII digits separated by single spaces, each fitting a ``bigint``.
    """
    body = F.rtrim("value")
    parts = F.split(body, " ")
    p = lines.select("value", body.alias("body"), parts.alias("parts"))
    ok = F.col("body").rlike(PLAY_LINE)
    nums = [F.when(F.size("parts") == 3, F.expr(f"try_cast(parts[{i}] AS BIGINT)")) for i in range(3)]
    p = p.select("value", ok.alias("ok"), *[n.alias(c) for n, c in zip(nums, ["user_id", "artist_id", "plays"])])
    reason = (F.when(F.col("value") == "", F.lit("empty line"))
              .when(~F.col("ok"), F.lit("not three space-separated digit runs"))
              .when(F.col("user_id").isNull() | F.col("artist_id").isNull() | F.col("plays").isNull(),
                    F.lit("number out of range")))
    return _split(p, reason, [F.col("user_id"), F.col("artist_id"), F.col("plays")])


def parse_purchases(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``buyer, product, amount`` from ``buyer,product,amount,time,channel`` lines.

    Fields split at every comma (no quoting), trailing empty fields dropped,
    each trimmed of spaces and tabs; at least five fields and a decimal
    amount are required.  Further fields are ignored.
    """
    fields = F.transform(comma_fields("value"), lambda f: trim_spaces_tabs(f))
    p = lines.select("value", fields.alias("f"))
    amount_text = F.col("f")[2]
    p = p.select("value", F.size("f").alias("nf"),
                 F.when(F.size("f") >= 3, F.col("f")[0]).alias("buyer"),
                 F.when(F.size("f") >= 3, F.col("f")[1]).alias("product"),
                 F.when(F.size("f") >= 3, amount_text).alias("amount_text"))
    amount = F.expr("try_cast(amount_text AS DOUBLE)")
    p = p.withColumn("amount", F.when(F.col("amount_text").rlike(DECIMAL), amount))
    reason = (F.when(F.col("nf") < 5, F.lit("fewer than 5 fields"))
              .when(F.col("amount").isNull(), F.lit("amount is not a decimal number")))
    return _split(p, reason, [F.col("buyer"), F.col("product"), F.col("amount")])


def parse_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``name, age`` from ``name, age`` lines; the age is trimmed, the name kept as is."""
    fields = comma_fields("value")
    p = lines.select("value", fields.alias("f"))
    age_text = trim_controls(F.col("f")[1])
    p = p.select("value", F.size("f").alias("nf"),
                 F.when(F.size("f") >= 2, F.col("f")[0]).alias("name"),
                 F.when(F.size("f") >= 2, age_text).alias("age_text"))
    p = p.withColumn("age", F.when(F.col("age_text").rlike(INTEGER), F.expr("try_cast(age_text AS INT)")))
    reason = (F.when(F.col("nf") < 2, F.lit("fewer than 2 fields"))
              .when(F.col("age").isNull(), F.lit("age is not an integer")))
    return _split(p, reason, [F.col("name"), F.col("age")])


def purchase_report(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: purchases, distinct buyers, revenue, most popular product and rejected lines.

    Lines are first grouped per product (partial aggregation keeps a hot
    product cheap), then reduced to one row; the top product is the
    product with most lines, ties to the smaller name.
    """
    per_product = valid.groupBy("product").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("amount").alias("revenue"))
    totals = per_product.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.min_by(F.struct("product", "n"), F.struct((-F.col("n")).alias("k"), F.col("product"))).alias("top"))
    buyers = valid.agg(F.count_distinct("buyer").alias("buyers"))
    rej = rejected.agg(F.count(F.lit(1)).alias("rejected"))
    return (totals.join(buyers, how="inner").join(rej, how="inner")
            .select("purchases", "buyers", "revenue",
                    F.col("top.product").alias("top_product"),
                    F.col("top.n").alias("top_n"), "rejected"))


def artist_play_totals(plays: DataFrame) -> DataFrame:
    """``artist_id, plays, listeners, lines`` per artist of the valid play records."""
    return plays.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("lines"))
