"""Prepares a document corpus for training, stage by stage.

Documents that fail the quality rules go, one of each group of near duplicates
stays, documents with benchmark items go, live-looking secrets are masked, and
what is left is packed into batches.  Each stage writes its result, so that a
later stage starts from a table and not from the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.contamination import drop_contaminated
from corvina.llm.near_duplicates import keep_one_of_each_group
from corvina.llm.packing import pack_texts
from corvina.llm.quality import keep_good_documents
from corvina.llm.secrets import mask_live_secrets
from corvina.llm.tables import materialize, with_row_key
from corvina.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; items under five words are also common phrases."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), fewest_words=5)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking secrets and bring the length column up to date."""
    masked = mask_live_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a padded batch, and return it whole with its place there."""
    # Rows may lack an id or share one.
    rows = with_row_key(docs, "__row")
    # Executors also sort whole texts here, so counting tokens gets less memory.
    places = pack_texts(rows, id_col="__row", memory=0.3).withColumnRenamed("doc_id", "__row")
    return rows.join(places, "__row").drop("__row")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret masking", secret_masking),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the packed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
