"""From raw documents to token files for language-model training, as a chain of Spark jobs.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base)``, where ``base`` is the folder
of tables, and returns the documents it keeps; the last returns one row for each tokenised document.
``run`` applies them to the table ``documents`` and writes every step's result to the shared output
folder, so that a failure costs one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recforge.llm import decontamination, mixing, quality, simhash, token_files
from recforge.llm.common import stored
from recforge.llm.queries import LANGUAGE_WEIGHTS, labelled_languages
from recforge.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, base, "labels"))
    return docs.where(model.score() >= 0.5) if model else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    return simhash.one_of_each_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents so that each language has its share of the tokens."""
    return mixing.mixed(docs, labelled_languages(docs, read_table(spark, base, "labels")), LANGUAGE_WEIGHTS)


def write_token_files(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the documents as token files; returns each document's place in them."""
    return token_files.round_trip(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mixing", mix_languages),
    ("token files", write_token_files),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus/{name.replace(' ', '-')}")
    return docs
