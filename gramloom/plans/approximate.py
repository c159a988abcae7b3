"""Approximate queries backed by compact sketches of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.ngrams import TRIGRAM
from gramloom.operators import sketches
from gramloom.operators.counts import trigrams
from gramloom.plans.inputs import Inputs, output_path
from gramloom.sources import layouts
from gramloom.sources.tables import save_table


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigrams, bigrams and trigrams per day and overall, to size a build."""
    return sketches.estimate_distinct_ngrams(Inputs(spark, data_dir).corpus_words())


def approx_frequent_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams with a relative frequency of at least 1 in 2,000, using bounded memory."""
    return sketches.estimate_frequent_trigrams(
        Inputs(spark, data_dir).corpus_words(), one_in=2000
    )


def approx_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus count of each held-out trigram from a stored count-min sketch."""
    inputs = Inputs(spark, data_dir)
    sketch = sketches.build_count_min_sketch(inputs.corpus_words())
    saved_sketch = save_table(sketch, output_path(spark, "count_min"))
    return sketches.count_min_lookup(_heldout_trigrams(inputs), saved_sketch)


def approx_trigram_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the model may contain each held-out trigram, using a stored Bloom filter."""
    inputs = Inputs(spark, data_dir)
    bloom_filter = sketches.build_bloom_filter(
        layouts.MODEL.parse(inputs.text("model_lines"))
    )
    saved_filter = save_table(bloom_filter, output_path(spark, "bloom"))
    return sketches.bloom_lookup(_heldout_trigrams(inputs), saved_filter)


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 63 quantiles that split the model's probabilities into equal-frequency bins."""
    model = layouts.MODEL.parse(Inputs(spark, data_dir).text("model_lines"))
    return sketches.estimate_probability_quantiles(model, bins=64)


def _heldout_trigrams(inputs: Inputs) -> DataFrame:
    return trigrams(inputs.heldout_words()).select(*TRIGRAM).distinct()
