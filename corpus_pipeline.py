"""The corpus pipeline: raw documents to token ids, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.contamination import find_leaks
from shelfstream.llm.filters import without
from shelfstream.llm.near_duplicates import near_duplicates
from shelfstream.llm.pieces import encode_documents
from shelfstream.llm.privacy import mask_personal_data
from shelfstream.llm.quality import THRESHOLD, score_quality
from shelfstream.session import new_workspace
from shelfstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled ones among ``docs``."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, labels, tuple(docs.columns), "_quality")
    return scored.where(F.col("_quality") >= THRESHOLD).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates; of rows that share an id, one stays too."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    left = without(docs, copies, "doc_id")
    repeated = left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = without(left, repeated, "doc_id")
    return once.union(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    path = f"{new_workspace(spark, 'leaks')}/ids"
    leaks.write.parquet(path)
    return without(docs, spark.read.parquet(path), "doc_id")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, with their score and the next best segmentation."""
    return encode_documents(docs, n=2).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "score", "others")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", keep_unleaked),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage is written as Parquet and read again by the next."""
    docs, work = read_table(spark, data_dir, "documents"), new_workspace(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
