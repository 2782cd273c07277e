"""Mail-style posts taken apart into header fields and the author's own text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvina.functions.text import content_lines, trim_spaces_tabs

FIELDS = {"sender": "From:", "subject": "Subject:", "organization": "Organization:"}


def parse_posts(posts: DataFrame) -> DataFrame:
    """``path, sender, subject, organization, text`` for every post (``path, content``).

    A post whose first line begins with a field name and a colon has a header,
    which ends at the first empty line.  The text is the rest without quoted
    lines and without the signature: the last line ``-- `` and all after it.
    Fields that the header lacks are null; a null content counts as empty.
    """
    lines = posts.select("path", content_lines(F.coalesce("content", F.lit(""))).alias("lines"))
    # Places count from 1; 0 means that there is no such line.
    ends = lines.select("path", "lines", F.array_position("lines", "").alias("gap"),
                        F.coalesce(F.get("lines", F.lit(0)).rlike("\\A[A-Za-z0-9-]+:"), F.lit(False)).alias("headed"))
    none = F.array().cast("array<string>")
    rest = F.slice("lines", F.col("gap") + 1, F.size("lines"))
    parts = ends.select(
        "path", F.when(~F.col("headed"), none).when(F.col("gap") == 0, F.col("lines"))
        .otherwise(F.slice("lines", F.lit(1), F.greatest(F.col("gap") - 1, F.lit(0)))).alias("header"),
        F.when(~F.col("headed"), F.col("lines")).when(F.col("gap") == 0, none).otherwise(rest).alias("body"))
    signed = parts.withColumn("signature", F.array_position(F.reverse("body"), "-- "))
    unsigned = F.when(F.col("signature") == 0, F.col("body")) \
        .otherwise(F.slice("body", F.lit(1), F.size("body") - F.col("signature")))

    def field(name: str) -> Column:
        first = F.get(F.filter("header", lambda line: line.rlike(f"\\A(?i:{name})")), F.lit(0))
        return trim_spaces_tabs(F.substring(first, len(name) + 1, F.length(first)))

    return signed.select("path", *[field(name).alias(column) for column, name in FIELDS.items()],
                         F.array_join(F.filter(unsigned, lambda line: ~line.startswith(">")), "\n").alias("text"))
