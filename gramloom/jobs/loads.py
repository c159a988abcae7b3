"""Jobs that merge stored text files or load them into typed Parquet tables.

Each job fails if its output directory exists and returns a DataFrame of the written data.
Malformed input lines are written to ``<output>.quarantine`` unless ``bad_lines`` sets another
path or is strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators.counts import merge_shards
from gramloom.operators.model import deduplicate_trigrams
from gramloom.operators.statistics import merge_stats
from gramloom.sources import files, layouts, tsv
from gramloom.sources.corpus import PathOrPaths
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import save_table, write_partitioned
from gramloom.sources.tsv import LENIENT, BadLinePolicy


def load_counts(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> DataFrame:
    """Load count shards, without merging them, into a table partitioned by n-gram order ``n``."""
    files.require_absent(spark, output)
    counts = tsv.read_count_shards(spark, inputs, bad_lines.beside(output))
    return write_partitioned(counts, output, "n")


def merge_count_shards(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> DataFrame:
    """Sum count shards into a single directory in the same format.

    The returned DataFrame also has a ``shards`` column: the number of shards containing the n-gram.
    """
    files.require_absent(spark, output)
    counts = tsv.read_count_shards(spark, inputs, bad_lines.beside(output))
    merged = materialize(merge_shards(counts))
    tsv.write_tsv(merged, output, layouts.COUNTS)
    return merged


def load_statistics(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> DataFrame:
    """Merge the numerator and denominator outputs into a table of six counts per trigram."""
    files.require_absent(spark, output)
    partial_stats = tsv.read_trigram_stats(spark, inputs, bad_lines.beside(output))
    return save_table(merge_stats(partial_stats), output)


def load_model(
    spark: SparkSession,
    inputs: PathOrPaths,
    output: str,
    bad_lines: BadLinePolicy = LENIENT,
) -> DataFrame:
    """Load model files into a table deduplicated by trigram, keeping the highest probability."""
    files.require_absent(spark, output)
    model = tsv.read_model(spark, inputs, bad_lines.beside(output))
    return save_table(deduplicate_trigrams(model), output)
