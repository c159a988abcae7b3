"""End-to-end builds of the sorted knowledge base from a corpus or from stored counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.ngrams import TRIGRAM
from gramloom.functions.text import HEBREW
from gramloom.jobs import stages
from gramloom.operators import statistics
from gramloom.operators.counts import ngram_counts
from gramloom.operators.model import (
    has_positive_denominators,
    cast_probability_to_float,
    score_words,
    trigram_probability,
    with_candidate_rank,
)
from gramloom.operators.words import StopWords, WordRule, extract_words
from gramloom.sources import files, layouts
from gramloom.sources.corpus import CORPUS_READERS, PathOrPaths
from gramloom.sources.scratch import materialize, materialize_by_order, scratch_scope
from gramloom.sources.sizing import limit_task_size
from gramloom.sources.tables import save_table, write_partitioned
from gramloom.sources.tsv import (
    LENIENT,
    BadLinePolicy,
    read_scores,
    read_trigram_stats,
    write_tsv,
)


def build_knowledge_base(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    alphabet: str = HEBREW,
    stop_words: StopWords | None = None,
    input_format: str = "sequencefile",
    keep_stages: bool = True,
    table: str | None = None,
) -> str:
    """Build the knowledge base in the new directory ``output`` and return the predictions path.

    The stages write ``counts``, ``numerators``, ``denominators``, ``probabilities`` and
    ``predictions``, in that order, and any failure aborts the run. If ``keep_stages`` is false,
    the middle three are not written. Stages exchange typed DataFrames, so no text is reparsed.

    Stop words affect the whole model, so ``stop_words`` is required; pass ``()`` for none.
    If ``table`` is set, the predictions and their rank (``place``) are also written to a new
    Parquet table at that path.
    """
    files.require_absent(spark, output)
    rule = WordRule(alphabet, stop_words)
    corpus = CORPUS_READERS[input_format](spark, inputs)
    predictions_path = files.join(output, "predictions")
    with scratch_scope(spark):
        counts = materialize_by_order(ngram_counts(extract_words(corpus, rule)))
        write_tsv(counts, files.join(output, "counts"), layouts.COUNTS)
        stats = materialize(statistics.compute_trigram_stats(counts))
        model = cast_probability_to_float(trigram_probability(stats))
        if keep_stages:
            stage_columns = {
                "numerators": layouts.NUMERATORS,
                "denominators": layouts.DENOMINATORS,
            }
            for name, columns in stage_columns.items():
                stages.write_half(
                    stats.select(*TRIGRAM, *columns), files.join(output, name)
                )
            write_tsv(model, files.join(output, "probabilities"), layouts.SCORES)
        stages.write_predictions(model, predictions_path, table)
    return predictions_path


def build_model_table(corpus: DataFrame, output: str, rule: WordRule) -> DataFrame:
    """Build a model from ``line`` into a new Parquet table sorted by context and ``place``."""
    files.require_absent(corpus.sparkSession, output)
    with scratch_scope(corpus.sparkSession), limit_task_size(corpus):
        model = score_words(extract_words(corpus, rule))
        return save_table(with_candidate_rank(model), output)


def build_model_per_group(
    corpus: DataFrame, output: str, rule: WordRule, group_col: str
) -> DataFrame:
    """Build one model per non-null ``group_col`` value, as Parquet partitioned by that column."""
    files.require_absent(corpus.sparkSession, output)
    with scratch_scope(corpus.sparkSession), limit_task_size(corpus):
        words = extract_words(corpus.where(corpus[group_col].isNotNull()), rule)
        return write_partitioned(score_words(words, [group_col]), output, group_col)


def resume_build(
    spark: SparkSession,
    count_inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
    table: str | None = None,
) -> str:
    """Run any incomplete stages from 2 to 5 and return the predictions path.

    ``output`` may be new or come from an earlier run of this job or `build_knowledge_base`.
    Completed stages are skipped. Partial outputs are left in place and never read; the stage is
    rerun into ``<stage>.retry-1``, ``<stage>.retry-2`` and so on. Malformed count lines are
    written once to ``counts.quarantine`` under ``output``, unless ``bad_lines`` sets another path
    or is strict. See `build_knowledge_base` for ``table``.
    """

    @cache
    def get_counts() -> DataFrame:
        policy = bad_lines.beside(files.join(output, "counts"))
        if files.is_complete(
            spark, files.find_usable_attempt_path(spark, policy.quarantine)
        ):
            policy = replace(policy, quarantine=None)
        return stages.load_merged_counts(spark, count_inputs, policy)

    def write_numerators(path: str) -> None:
        stages.write_half(statistics.numerators(get_counts()), path)

    def write_denominators(path: str) -> None:
        stages.write_half(statistics.denominators(get_counts()), path)

    def write_probabilities(path: str) -> None:
        stats_paths = [
            _get_or_run_stage(
                spark, files.join(output, "numerators"), write_numerators
            ),
            _get_or_run_stage(
                spark, files.join(output, "denominators"), write_denominators
            ),
        ]
        stats = statistics.merge_stats(read_trigram_stats(spark, stats_paths, LENIENT))
        valid_stats = stats.where(has_positive_denominators() & (stats.n3 > 0))
        write_tsv(trigram_probability(valid_stats), path, layouts.SCORES)

    def write_predictions(path: str) -> None:
        scores_path = _get_or_run_stage(
            spark, files.join(output, "probabilities"), write_probabilities
        )
        stages.write_predictions(read_scores(spark, scores_path), path, table)

    with scratch_scope(spark):
        predictions_path = _get_or_run_stage(
            spark, files.join(output, "predictions"), write_predictions
        )
        if table is not None and not files.is_complete(spark, table):
            save_table(with_candidate_rank(read_scores(spark, predictions_path)), table)
    return predictions_path


def _get_or_run_stage(
    spark: SparkSession, stage_path: str, write_fn: Callable[[str], None]
) -> str:
    """Return the path of the stage's completed attempt, running the stage if there is none."""
    attempt_path = files.find_usable_attempt_path(spark, stage_path)
    if not files.is_complete(spark, attempt_path):
        write_fn(attempt_path)
    return attempt_path
