"""The corpus operators as named jobs over a folder of tables, each on its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recforge.llm import decontamination, line_dedup, mixing, quality, simhash, substring_dedup, token_files
from recforge.llm.fill_in_middle import fill_in_middle, restore
from recforge.llm.language_model import score_documents
from recforge.llm.top_k import top_k
from recforge.llm.whitening import whiten
from recforge.sources.tables import read_table

# Share of the training tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    """Drop lines of 20 characters or more that three or more documents hold, except in the newest."""
    kept = line_dedup.dedup_lines(read_table(spark, base, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of two bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a classifier co-trained on the quality labels; keep from 0.5 up."""
    scored = quality.with_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"), "score")
    return scored.select("doc_id", "score").withColumn("keep", F.col("score") >= 0.5)


def dedup_passages(spark: SparkSession, base: str) -> DataFrame:
    """Remove passages of 13 words or more that a document with a smaller id has too."""
    kept = substring_dedup.dedup_passages(read_table(spark, base, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches by inner product, among all embeddings, for every fiftieth one."""
    return top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to 8% of its length in edits."""
    return decontamination.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), errors=0.08)


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, domain``: the reviewed documents, those in ``labels``, with their language."""
    reviewed = labels.select("doc_id").where("doc_id is not null").distinct()
    return docs.join(reviewed, "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def mix_languages(spark: SparkSession, base: str) -> DataFrame:
    """How often to repeat each document so that every language has its share of the tokens."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    return mixing.document_rates(docs, labelled_languages(docs, labels), LANGUAGE_WEIGHTS)


def write_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, each ending with id 2, and read them back."""
    return token_files.round_trip(read_table(spark, base, "documents"))


def fill_in_middle_examples(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    examples = restore(fill_in_middle(read_table(spark, base, "documents")))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings on their 8 leading principal axes, uncorrelated and with variance one."""
    return whiten(read_table(spark, base, "embeddings"), components=8, scale=1024, offset=100_000)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a recurrent model that hasn't seen a seventh of them."""
    return score_documents(read_table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
