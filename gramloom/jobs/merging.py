"""Jobs that build per-group back-off models and merge them without rereading the corpus."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.text import HEBREW
from gramloom.operators.backoff import in_log10, witten_bell
from gramloom.operators.counts import ngram_counts, with_ngram_text
from gramloom.operators.mixing import mix_models
from gramloom.operators.words import StopWords, WordRule, extract_words
from gramloom.sources import files
from gramloom.sources.arpa import write_arpa
from gramloom.sources.scratch import materialize, scratch_scope

ORDER = 3
STORED_MODEL_SCHEMA = "model string, n int, ngram string, p double, backoff double"


def build_backoff_models(
    corpus: DataFrame,
    output: str,
    group: str,
    alphabet: str = HEBREW,
    stop_words: StopWords | None = None,
) -> None:
    """Build and save a Witten-Bell model for each non-null value of the ``group`` column.

    Stop words affect every model, so ``stop_words`` is required; pass ``()`` for none.
    """
    files.require_absent(corpus.sparkSession, output)
    rule = WordRule(alphabet, stop_words)
    labelled = corpus.where(corpus[group].isNotNull())
    lines = labelled.select(corpus[group].cast("string").alias("model"), "line")
    with scratch_scope(corpus.sparkSession):
        counts = ngram_counts(
            extract_words(lines, rule), ["model"], orders=range(1, ORDER + 1)
        )
        models = witten_bell(with_ngram_text(counts), ORDER, by=["model"])
        models.write.parquet(output, compression="zstd")


def merge_stored_models(
    spark: SparkSession,
    models: str,
    output: str,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Interpolate stored back-off models and write the result to a new directory in ARPA format.

    Returns the merged model with log10 values. See `mix_models` for ``weights``.
    """
    files.require_absent(spark, output)
    stored_models = spark.read.schema(STORED_MODEL_SCHEMA).parquet(models)
    merged = materialize(in_log10(mix_models(stored_models, weights, ORDER)))
    write_arpa(merged, output, ORDER)
    return merged
