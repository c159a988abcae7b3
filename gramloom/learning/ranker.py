"""Rerank a model's candidates using the words that users actually entered.

Each candidate has three features: its model probability, how often users entered it after the same
two words, and how often after the same last word. Logistic regression learns their weights.
Requests with the same query (the ``QUESTION`` columns) share their candidates, so all work is done
once per distinct query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    pmod,
    stack,
    struct,
    xxhash64,
)

from gramloom.functions.ngrams import TRIGRAM
from gramloom.operators.skew import lookup, lookup_each, match
from gramloom.operators.suggestions import QUESTION, explode_prefixes
from gramloom.sources import files
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_table

REGULARIZATION = 0.001

# Without training examples, rank by model probability alone.
_DEFAULT_WEIGHTS = (1.0, 0.0, 0.0)
_WEIGHTS_SCHEMA = "log_p double, after_context double, after_word double"
_USAGE_SCHEMA = "w1 string, w2 string, w3 string, after_context bigint"


@dataclass(frozen=True)
class Ranker:
    """The three feature weights and the usage count of each trigram entered by users."""

    weights: tuple[float, ...]
    usage: DataFrame

    def save(self, path: str) -> None:
        """Write the ranker as Parquet under a new directory."""
        self.usage.write.parquet(files.join(path, "usage"))
        weights = create_literal_table(
            self.usage.sparkSession, [self.weights], _WEIGHTS_SCHEMA
        )
        weights.write.parquet(files.join(path, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ranker:
        """Load a ranker written by `save`."""
        weights = (
            spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(files.join(path, "weights"))
            .first()
        )
        usage = spark.read.schema(_USAGE_SCHEMA).parquet(files.join(path, "usage"))
        return cls(tuple(weights), usage)


def train_ranker(requests: DataFrame, model: DataFrame) -> Ranker:
    """Train a ranker for a model's candidates, using the prepared requests' ``next_word`` as label.

    To avoid label leakage during fitting, half of the requests supply the usage features and the
    other half the labels. The returned ranker holds the usage counts of all requests.
    """
    in_label_split = pmod(xxhash64("request_id"), lit(2)) == 0
    entry_counts = materialize(
        requests.dropna(subset=["w1", "next_word"])
        .groupBy(*QUESTION, col("next_word").alias("w3"))
        .agg(count("*").alias("entered"), count_if(in_label_split).alias("chosen"))
    )
    usage, feature_split_usage = (
        entry_counts.groupBy(*TRIGRAM).agg(F.sum(count_col).alias("after_context"))
        for count_col in (col("entered"), col("entered") - col("chosen"))
    )
    candidates = match(
        _candidates(entry_counts, model, feature_split_usage),
        entry_counts,
        [*QUESTION, "w3"],
        "left",
    )
    examples = materialize(
        _build_training_examples(materialize(candidates.fillna(0, "chosen")))
    )
    if examples.isEmpty():
        return Ranker(_DEFAULT_WEIGHTS, usage)
    regression = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, tol=1e-4
    )
    lr_model = regression.fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    # Clip negative weights: a higher feature value must never lower a rank, even with sparse logs.
    weights = lr_model.coefficients.toArray()[: len(_DEFAULT_WEIGHTS)].clip(min=0)
    return Ranker(tuple(weights.tolist()), usage)


def rank_requests(requests: DataFrame, model: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the ``candidates`` count and top ``suggestion`` for prepared requests that have any."""
    requests = materialize(requests)
    score = sum(
        weight * feature for weight, feature in zip(ranker.weights, _feature_columns())
    )
    suggestions = (
        _candidates(requests, model, ranker.usage)
        .groupBy(*QUESTION)
        .agg(
            count("*").alias("candidates"),
            F.min(struct(-score, -col("p"), "w3"))["w3"].alias("suggestion"),
        )
    )
    return lookup(requests, suggestions, QUESTION).select(
        "request_id", "candidates", "suggestion"
    )


def _feature_columns() -> list[Column]:
    return [log("p"), log1p("after_context"), log1p("after_word")]


def _candidates(queries: DataFrame, model: DataFrame, usage: DataFrame) -> DataFrame:
    bigram_usage = usage.groupBy("w2", "w3").agg(
        F.sum("after_context").alias("after_word")
    )
    candidates = explode_prefixes(model, queries)
    with_usage = lookup_each(
        candidates, [(usage, TRIGRAM), (bigram_usage, ["w2", "w3"])], "left"
    )
    return with_usage.fillna(0, ["after_context", "after_word"])


def _build_training_examples(candidates: DataFrame) -> DataFrame:
    """Build positive and negative examples, weighted by how often a candidate or another was chosen."""
    query_stats = (
        candidates.groupBy(*QUESTION)
        .agg(
            F.sum("chosen").alias("decided"),
            count("*").alias("rivals"),
            F.sum("p").alias("mass"),
            F.sum("after_word").alias("usage"),
        )
        .where((col("decided") > 0) & (col("rivals") > 1))
    )
    weighted_labels = stack(
        lit(2), lit(1), "chosen", lit(0), col("decided") - col("chosen")
    )
    # These features are constant within a query, so they calibrate the fit but not the ranking.
    query_features = [log("rivals"), log("mass"), log1p("usage")]
    features = array(*_feature_columns(), *query_features).alias("features")
    return (
        lookup(candidates, query_stats, QUESTION)
        .select("*", weighted_labels.alias("label", "weight"))
        .where(col("weight") > 0)
        .select("label", "weight", features)
    )
