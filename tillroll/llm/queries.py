"""The text operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads whole tables named
``<data_dir>/<table>.parquet`` and returns the operator's full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, exact_dedup, html_text, language_model, mixing, packing, quality, simhash, token_files, toxicity
from tillroll.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mixture takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id",
        F.col("mix.size").alias("size"),
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        F.col("mix.taken").alias("taken"),
        "source",
        F.col("mix.copies").alias("copies"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test items of the benchmark found in documents."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files in the session's shared folder and reads them back."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, data_dir, "documents"), f"{tokenizer_dir}/byte_bpe_50k.json", folder)
    return token_files.token_digests(token_files.read_token_files(spark, folder))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    model = language_model.learn_language_model(docs, ~held_out)
    return language_model.score_texts(model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's visible text."""
    return _table(spark, data_dir, "pages").select("page_id", "url", html_text.page_text("html").alias("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = quality.learn_quality(docs, _table(spark, data_dir, "labels"), ~held_out)
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).alias("keep"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 ids."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file).drop("ids")
