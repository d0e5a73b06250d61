"""Named queries: each applies one operator, with its production parameters, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm import contamination, extraction, hosts, language, near_duplicates, pieces, privacy, quality, repeats, toxicity, vectors
from shelfstream.llm.labelled import fold
from shelfstream.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, links and keep decision of every document in the n-gram Jaccard join."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keep decision of every embedding."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data spans of every document."""
    found = privacy.personal_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(F.size(f"{k.name}_spans").cast("long").alias(f"n_{k.name}") for k in privacy.KINDS if k.base),
        F.sha2(privacy.span_list(base_only=True), 256).alias("base_sha256"),
        privacy.span_list(base_only=False).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled documents is held out of training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    learned = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(documents, learned)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labelled documents is held out of training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(documents, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that occur earlier."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items it holds."""
    return contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document with their scores, and whether decoding restores the text."""
    documents = read_table(spark, data_dir, "documents")
    coded = pieces.encode_documents(documents.select("doc_id", "text"), keep_text=True, n=2)
    second = F.get("others", F.lit(0))
    return coded.select("doc_id", "pieces", "score", second["pieces"].alias("next_pieces"), F.coalesce(second["score"], F.lit(float("-inf"))).alias("next_score"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.detect_languages(documents, language.fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_switches")


URL_RULES = (
    hosts.Rule("allow", "org"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page; a labelled page is good if its text is, and not toxic."""
    labels = read_table(spark, data_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return hosts.judge_urls(read_table(spark, data_dir, "pages"), outcomes, URL_RULES)
