"""Text quality by co-training two classifiers that see different things.

One sees a document's text, the other its metadata (language, source, stated
length). Both start from the labelled documents. In every round each one marks
the unlabelled documents that it is sure about, and the other learns from them. On
labelled documents set apart, the two opinions are then calibrated and combined.

All documents take part. Their features are computed once and kept; every fit is a
distributed one over them, so nothing but the weights reaches the driver.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm.words import utf8, words
from tillroll.session import checkpoint_root

_MARKS = np.frombuffer(string.punctuation.encode(), np.uint8)
_SURE = 0.95
_METADATA_WEIGHTS = 1 << 16  # languages and sources share them by a hash, however many there are
_VIEWS = ("text_view", "metadata_view")


def text_features(text: bytes) -> list[float]:
    """Shares of letters, digits, space and each mark; how long, varied and repetitive the words are."""
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
    found = words(text)
    n = max(len(found), 1)
    return [
        letters[65:91].sum(),
        letters[97:123].sum(),
        letters[48:58].sum(),
        letters[128:].sum(),
        letters[32],
        letters[10],
        np.log1p(len(found)) / 10,
        len(text) / n / 10,
        len(set(found)) / n,
        sum(map(eq, found, found[1:])) / n,
        *np.minimum(letters[_MARKS] * 20, 1),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _text_view(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([text_features(text) for text in batch], dtype=object)


def _features(docs: DataFrame, *others: Column) -> DataFrame:
    """Both views of every document, and the other columns asked for."""
    known = [F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("none")).alias(name) for name in ("lang", "source")]
    chars = F.col("n_chars").cast("double")
    length = F.when(chars > 0, F.log1p(chars) / 10).otherwise(0.0)
    return docs.select(
        *others,
        _text_view(utf8("text")).alias("text_array"),
        *known,
        F.when(chars.isNull() | F.isnan(chars), 0.0).otherwise(length).alias("length"),
        (chars.isNull() | F.isnan(chars)).cast("double").alias("no_length"),
    )


def _with_vectors(rows: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=["lang", "source", "length", "no_length"], outputCol="metadata_view", numFeatures=_METADATA_WEIGHTS
    )
    return hasher.transform(rows.withColumn("text_view", array_to_vector("text_array")))


@dataclass
class Quality:
    """``views`` holds the text and the metadata classifier; without labels of both kinds there are none."""

    views: list[LogisticRegressionModel]
    constant: float
    shares: tuple[float, float] = (0.0, 0.0)


def _fit(rows: DataFrame, view: str, penalty: float) -> LogisticRegressionModel:
    """Takes the view, label and weight; the penalty is as large as that of so many rows."""
    total = rows.agg(F.sum("weight")).first()[0]
    learner = LogisticRegression(
        featuresCol=view, labelCol="label", weightCol="weight", regParam=penalty / total / 2, standardization=False, maxIter=25, tol=1e-4
    )
    return learner.fit(rows)


def _opinion(model: LogisticRegressionModel, rows: DataFrame, into: str) -> DataFrame:
    """Adds the classifier's log-odds that a document is good."""
    model = model.copy().setRawPredictionCol("raw").setProbabilityCol("").setPredictionCol("")
    return model.transform(rows).withColumn(into, vector_to_array("raw")[1]).drop("raw")


def _taught(rows: DataFrame, teacher: LogisticRegressionModel | None) -> DataFrame:
    """The labelled rows, and the unlabelled ones that the other view's classifier is sure about.

    What it says weighs as much as all labels together at most, however many documents have none.
    """
    labelled = rows.where("label IS NOT NULL").withColumn("weight", F.lit(1.0))
    if teacher is None:
        return labelled
    log_odds = float(np.log(_SURE / (1 - _SURE)))
    told = _opinion(teacher, rows.where("label IS NULL"), "opinion").where(F.abs("opinion") >= log_odds)
    weight = min(1.0, labelled.count() / max(told.count(), 1))
    told = told.withColumn("label", (F.col("opinion") > 0).cast("double")).withColumn("weight", F.lit(weight))
    return labelled.unionByName(told.drop("opinion"))


def _both_kinds(rows: DataFrame) -> bool:
    return rows.select("label").distinct().where("label IS NOT NULL").count() == 2


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rounds: int = 2) -> Quality:
    """Learns from all labelled and unlabelled documents.

    ``docs`` has doc_id, text, lang, source and n_chars, ``labels`` doc_id and quality
    (0 or 1; rows with null are left out, and an id with both counts as good).
    ``learn_from`` is a condition on doc_id for both. Nulls are allowed everywhere;
    further columns don't matter. Where labels of one kind or all are missing, every
    document gets the same score.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs if learn_from is None else docs.where(learn_from)
    labelled = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    kept = _features(docs, F.col("doc_id")).join(labelled, "doc_id", "left")
    apart = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)) == 0)
    rows = kept.withColumn("apart", F.coalesce(apart, F.lit(False))).drop("doc_id").checkpoint()
    learns, calibrates = (_with_vectors(rows.where(F.col("apart") == chosen)) for chosen in (False, True))
    if not _both_kinds(learns):
        good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("label")).first()
        return Quality([], float(np.log((good + 1) / (n - good + 1))))
    views: list[LogisticRegressionModel] = []
    for _ in range(rounds + 1):
        teachers = views[::-1] or [None, None]
        views = [_fit(_taught(learns, teacher), view, penalty=1.0) for view, teacher in zip(_VIEWS, teachers)]
    if not _both_kinds(calibrates):
        return Quality(views, 0.0, (0.5, 0.5))
    judged = _opinion(views[1], _opinion(views[0], calibrates, "by_text"), "by_metadata")
    opinions = judged.select("label", F.lit(1.0).alias("weight"), array_to_vector(F.array("by_text", "by_metadata")).alias("opinions"))
    together = _fit(opinions, "opinions", penalty=0.1)
    return Quality(views, float(together.intercept), tuple(map(float, together.coefficients)))


def score_quality(docs: DataFrame, model: Quality, into: str = "score") -> DataFrame:
    """Adds how likely each document is good, from 0 to 1, by its columns text, lang, source and n_chars.

    Nulls are allowed in all of them; a null text counts as empty. All other columns
    stay, whatever their names; one named ``into`` is replaced.
    """
    line = F.lit(model.constant)
    if model.views:
        docs_and_views = _with_vectors(_features(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("document")))
        scored = _opinion(model.views[1], _opinion(model.views[0], docs_and_views, "by_text"), "by_metadata")
        line = line + F.lit(model.shares[0]) * F.col("by_text") + F.lit(model.shares[1]) * F.col("by_metadata")
        return scored.select("document.*", (1 / (1 + F.exp(-line))).alias(into))
    return docs.withColumn(into, 1 / (1 + F.exp(-line)))
