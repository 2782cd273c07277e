"""Secrets in texts, told apart by how many owners share them.

A credential that many owners publish was copied from some manual; one that a
single owner has may be live.  So candidates are counted over the whole corpus
by the distinct repositories and owners that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.llm.tables import materialize, text_key
from corvina.sources.tables import read_table

#: Patterns of the kinds that are always reported, in their order, with the group that is the secret itself.
KINDS = {
    "assign": ("((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2),
    "access": ("AKIA[A-Z0-9]{16,}", 0),
    "hex": ("[0-9a-f]{24,}", 0),
}
SHORTEST_ASSIGNED = 6
#: Other long tokens with digits and letters in both cases; reported only if few owners have them.
TOKEN = ("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0)
MASK = "<secret>"
#: Matches whose places are added up at a time; growing one list over all matches of a text would copy it for each.
BLOCK_MATCHES = 100


def _matches(text: Column, pattern: str, group: int) -> Column:
    """``(start, end, value)`` of all matches in code points, from what lies between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start_of_text = F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), add, lambda b: F.struct(
            b["at"].alias("at"), F.concat(done["blocks"], F.array(b["spans"])).alias("blocks")))

    # The one-element array hands the parts to the inner functions as a value, not as work to repeat.
    blocks = F.transform(F.array(parts), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(BLOCK_MATCHES)), lambda i: F.slice(p, i, BLOCK_MATCHES)))[0]
    folded = F.aggregate(blocks, start_of_text, add_block, lambda done: F.flatten(done["blocks"]))
    return F.when(text.rlike(pattern), folded).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidate spans of a text by start and kind: ``(start, order, end, kind, value_start, secret)``.

    ``secret`` is a hash of the secret itself, which starts at ``value_start``.
    """
    def spans(order: int, kind: str, pattern: str, group: int, wanted) -> Column:
        return F.transform(F.filter(_matches(text, pattern, group), wanted), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            (s["end"] - F.length(s["value"])).alias("value_start"), F.xxhash64(s["value"]).alias("secret")))

    def mixed(s: Column) -> Column:
        return s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")

    def long_enough(s: Column) -> Column:
        return F.length(s["value"]) >= (SHORTEST_ASSIGNED if kind == "assign" else 0)

    base = []
    for order, (kind, (pattern, group)) in enumerate(KINDS.items()):
        base.append(spans(order, kind, pattern, group, long_enough))
    return F.array_sort(F.concat(*base, spans(len(KINDS), "token", *TOKEN, mixed)))


def judged_spans(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str,
                 example_owners: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with a ``row`` number and their text's key; and each row's reported ``spans``.

    A span is an ``example`` if at least ``example_owners`` owners, in as
    many repositories, have its secret.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"),
        text_key(text).alias("text_key"), candidates(text).alias("spans"))
        .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = found.where(F.size("spans") > 0).select("row", "repo", "owner", F.explode("spans").alias("span"))
    held = spans.groupBy(F.col("span.secret").alias("secret")) \
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repo").alias("repos"))
    examples = materialize(held.where((F.col("owners") >= example_owners) & (F.col("repos") >= example_owners))
                           .select("secret", F.lit(True).alias("example")), "example-secrets")
    judged = spans.join(examples, F.col("span.secret") == F.col("secret"), "left") \
        .select("row", F.col("span").withField("example", F.coalesce("example", F.lit(False))).alias("span"))
    # A token is left out if a base span that begins before it reaches into it, or one that begins later begins within.
    in_text = Window.partitionBy("row")
    is_base = F.col("span.kind") != "token"
    covered = F.max(F.when(is_base, F.col("span.end"))).over(
        in_text.orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(is_base, F.col("span.start"))).over(
        in_text.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1))
    free = (F.coalesce(covered, F.lit(0)) <= F.col("span.start")) & (
        F.coalesce(following, F.col("span.end")) >= F.col("span.end"))
    rows = judged.withColumn("free", free).where(is_base | ~F.col("span.example") & F.col("free")) \
        .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    return found.drop("spans"), rows


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                  owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """Secrets in the whole text of every document.

    Counts by kind, a digest of the base kinds' spans, all ``spans`` as
    ``kind:start:end`` in code points, and how many of them are widely copied
    examples (``n_examples``) or look live (``n_live``).  Without
    repositories in the data, each document stands for one.  Null texts count
    as empty; secrets without an owner add to no owner's count; repeated rows
    each get their row.
    """
    rows, spans = judged_spans(docs, id_col, text_col, repo_col, owner_col, example_owners)
    none = F.array().cast(spans.schema["spans"].dataType)
    report = rows.join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none))

    def count(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return report.select(
        "doc_id", *map(of_kind, KINDS),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "token")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        count(lambda s: s["example"]).alias("n_examples"), count(lambda s: ~s["example"]).alias("n_live"))


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                      owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """``docs`` with every live-looking secret in ``text_col`` replaced by a mask; examples stay.

    All rows and columns are kept.  What is masked depends on the text alone,
    so rows without an id, or with one that others share, are masked too.
    """
    rows, spans = judged_spans(docs, id_col, text_col, repo_col, owner_col, example_owners)
    live = spans.withColumn("spans", F.filter("spans", lambda s: ~s["example"])).where(F.size("spans") > 0)
    masks = materialize(live.join(rows, "row").dropDuplicates(["text_key"])
                        .select(F.col("text_key").alias("__text"), F.array_sort(F.transform("spans", lambda s: F.struct(
                            s["value_start"].alias("start"), s["end"].alias("end")))).alias("__masks")),
                        "secret-masks")
    text = F.col(text_col)

    def add(done: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        mask = F.when(span["start"] >= done["at"], MASK).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["text"], F.substring(text, done["at"] + 1, gap), mask).alias("text"))

    masked = F.aggregate("__masks", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return docs.join(masks, text_key(text) == F.col("__text"), "left") \
        .withColumn(text_col, F.when(F.col("__masks").isNull(), text).otherwise(masked)).select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with its source as the owner."""
    return secret_report(read_table(spark, data_dir, "documents"))
