"""The five build stages as standalone jobs that read and write directories of text files.

Each stage fails if its output directory exists. Malformed input lines are written to
``<output>.quarantine`` unless ``bad_lines`` sets another path or is strict. A stage rerun after a
failure leaves earlier side outputs in place and writes new ones with a ``.retry-1`` suffix.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gramloom.operators import statistics
from gramloom.operators.counts import merge_counts, ngram_counts
from gramloom.operators.model import (
    has_positive_denominators,
    order_predictions,
    trigram_probability,
    with_candidate_rank,
)
from gramloom.operators.words import WordRule, extract_words
from gramloom.session import temporarily_enable
from gramloom.sources import files, layouts, tsv
from gramloom.sources.corpus import CORPUS_READERS, PathOrPaths
from gramloom.sources.scratch import materialize, materialize_by_order, scratch_scope
from gramloom.sources.tsv import LENIENT, BadLinePolicy

_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def count_ngrams(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    rule: WordRule,
    input_format: str = "sequencefile",
) -> None:
    """Stage 1: count the unigrams, bigrams, trigrams and total words in the corpus."""
    files.require_absent(spark, output)
    corpus = CORPUS_READERS[input_format](spark, inputs)
    tsv.write_tsv(ngram_counts(extract_words(corpus, rule)), output, layouts.COUNTS)


def attach_numerators(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> None:
    """Stage 2: read counts and write numerators as ``w1 w2 w3<TAB>n1 n2 n3 0 0 0``."""
    files.require_absent(spark, output)
    with scratch_scope(spark):
        counts = load_merged_counts(spark, inputs, bad_lines.beside(output))
        write_half(statistics.numerators(counts), output)


def attach_denominators(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> None:
    """Stage 3: read counts and write denominators as ``w1 w2 w3<TAB>0 0 0 c0 c1 c2``."""
    files.require_absent(spark, output)
    with scratch_scope(spark):
        counts = load_merged_counts(spark, inputs, bad_lines.beside(output))
        write_half(statistics.denominators(counts), output)


def compute_probabilities(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> None:
    """Stage 4: merge the numerator and denominator outputs and score each trigram.

    Trigrams with a zero denominator cannot be scored; their statistics go to ``<output>.unscored``.
    """
    files.require_absent(spark, output)
    unscored_path = files.next_attempt_path(spark, f"{output.rstrip('/')}.unscored")
    with scratch_scope(spark):
        partial_stats = tsv.read_trigram_stats(spark, inputs, bad_lines.beside(output))
        stats = materialize(statistics.merge_stats(partial_stats))
        tsv.write_tsv(
            stats.where(~has_positive_denominators()), unscored_path, layouts.STATS
        )
        tsv.write_tsv(
            trigram_probability(stats.where(has_positive_denominators())),
            output,
            layouts.SCORES,
        )


def arrange_predictions(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> None:
    """Stage 5: globally sort a model by context and descending probability."""
    files.require_absent(spark, output)
    with scratch_scope(spark):
        write_predictions(
            tsv.read_model(spark, inputs, bad_lines.beside(output)), output
        )


def write_predictions(model: DataFrame, output: str, table: str | None = None) -> None:
    """Write a model as sorted TSV and optionally as Parquet with ``place``, sorting only once."""
    if table is None:
        tsv.write_tsv(order_predictions(model), output, layouts.SCORES)
        return
    # Unlike a stored table, a cache preserves partition order. Partitions lost to an executor
    # failure are recomputed from the same range boundaries.
    with temporarily_enable(model.sparkSession, _COALESCE_CACHED_PLANS):
        ranked = with_candidate_rank(model).persist(StorageLevel.DISK_ONLY)
    try:
        tsv.write_tsv(ranked, output, layouts.SCORES)
        ranked.write.parquet(table)
    finally:
        ranked.unpersist()


def load_merged_counts(
    spark: SparkSession, inputs: PathOrPaths, bad_lines: BadLinePolicy
) -> DataFrame:
    """Parse and sum count files, materializing the result for reuse in downstream lookups."""
    return materialize_by_order(
        merge_counts(tsv.read_ngram_counts(spark, inputs, bad_lines))
    )


def write_half(half: DataFrame, output: str) -> None:
    """Write numerators or denominators, zero-filling the missing statistics columns."""
    tsv.write_tsv(statistics.zero_fill_stats(half), output, layouts.STATS)
