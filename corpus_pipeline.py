"""The corpus pipeline: from raw documents to a training mix.

Each stage takes the documents that the one before kept, and its result is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import decontamination, language_id, line_dedup, mixing, ngram_join
from pricelens.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters and ambiguous ones go."""
    return docs.where(language_id.recognised(language_id.fit(docs))("text"))


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat others."""
    return line_dedup.without_repeated_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    others = ngram_join.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target sizes."""
    return mixing.mixed(docs)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
