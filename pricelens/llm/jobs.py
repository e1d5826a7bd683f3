"""Corpus jobs: each reads a folder of tables and returns one operator's findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    decontamination, katz, language_id, line_dedup, merkle, mixing, ngram_join, passages, quality, sharding, topk_search, whitening,
)
from pricelens.llm.language_id import remainder
from pricelens.llm.storage import stored


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontamination.leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th vector with all others."""
    vectors = stored(topk_search.quantized(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "vectors")
    return topk_search.top_matches(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that has not seen the held-out fifth."""
    docs = documents(spark, data_dir)
    model = language_id.fit(docs.where(remainder("doc_id", 5) != 0))
    return language_id.predict(docs, model).withColumn("held_out", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that earlier documents have."""
    return (passages.remove_repeats(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its lines repeat other lines."""
    return line_dedup.repeated_by_document(documents(spark, data_dir))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability by a backoff model that has not seen the held-out seventh."""
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    return katz.score(documents(spark, data_dir).withColumn("train", ~held_out)).withColumn("held_out", held_out)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates that it belongs to."""
    return ngram_join.near_duplicates(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from trees that have not seen the labels of the held-out quarter."""
    stats = stored(quality.with_statistics(documents(spark, data_dir)), "statistics")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = quality.fit(stats, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return (quality.score(stats, model).withColumn("held_out", held_out)
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.taken_words(documents(spark, data_dir))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading components, whitened. Deviations beyond 64 bits are NULL."""
    rows = whitening.whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return whitening.whitened(rows, whitening.fit(rows)).withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' Merkle tree, and whether it exposes a seventh of them whose n_chars is presented as one more."""
    presented = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, merkle.document_digest(F.col("n_chars") + 1))
    signed = merkle.manifest(documents(spark, data_dir), F.coalesce(presented, merkle.document_digest()))
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return (signed.withColumn("folded_root", merkle.folded(F.col("presented"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight; the shards' numbers of rows differ by one at most."""
    return (sharding.interleaved(documents(spark, data_dir), 8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
