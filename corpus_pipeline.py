"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the one before kept and
returns documents again, the last one a row per written record. ``run`` writes
every stage's result as Parquet and reads it back, so a lost executor never sets
the work back by more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, mixing, simhash, token_files, toxicity
from tillroll.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, _table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.sample_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    folder = f"{checkpoint_root(spark)}/corpus-tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return token_files.token_digests(token_files.read_token_files(spark, folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's rows."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = _table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
