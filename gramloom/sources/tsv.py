"""Readers and writers for directories of tab-separated counts, statistics and models.

Files written by this library are identified by a file name prefix. Their counts are sums, exact up
to the maximum bigint, and an unparseable line in one fails the job. All other files are external
input, whose malformed lines and oversized counts are handled according to `BadLinePolicy`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    substring_index,
    when,
    xxhash64,
)

from gramloom.sources import files, layouts
from gramloom.sources.corpus import PathOrPaths, to_path_list
from gramloom.sources.layouts import Layout
from gramloom.sources.scratch import materialize, scratch_path
from gramloom.sources.tables import save_table

OWN_FILE_PREFIX = "part-gramloom"


class MalformedLineError(ValueError):
    """Raised when a strict read finds a line that does not match the expected layout."""


@dataclass(frozen=True)
class BadLinePolicy:
    """Controls how a read handles malformed lines, which are always excluded from the result.

    With ``strict``, the read fails on the first malformed line. Otherwise, if ``quarantine`` is
    set, malformed lines and their file names are written to a new Parquet table at that path. If
    the path exists, for example on a rerun, ``<quarantine>.retry-1`` is used, and so on. A line in
    an external file is also malformed if it has a count longer than ``max_digits`` digits.
    """

    quarantine: str | None = None
    strict: bool = False
    max_digits: int = layouts.DEFAULT_DIGITS

    def beside(self, output_path: str) -> BadLinePolicy:
        """Return a copy whose quarantine path defaults to ``<output_path>.quarantine``."""
        return replace(
            self, quarantine=self.quarantine or f"{output_path.rstrip('/')}.quarantine"
        )

    def handle(self, malformed_df: DataFrame, layout: Layout) -> None:
        """Apply the policy to rows whose ``line`` does not match the layout."""
        if self.strict:
            if first_row := malformed_df.first():
                raise MalformedLineError(
                    f"malformed {layout.name} line: {first_row.asDict()}"
                )
        elif self.quarantine:
            malformed_df.write.parquet(
                files.next_attempt_path(malformed_df.sparkSession, self.quarantine)
            )


STRICT = BadLinePolicy(strict=True)
LENIENT = BadLinePolicy()


def read_tsv(
    spark: SparkSession,
    paths: PathOrPaths,
    layout: Layout,
    policy: BadLinePolicy = STRICT,
) -> DataFrame:
    """Read text files and parse their well-formed lines into typed columns."""
    return (
        _read_valid_lines(spark, paths, layout, policy)
        .withColumns(layout.fields())
        .drop("line")
    )


def read_ngram_counts(
    spark: SparkSession, paths: PathOrPaths, policy: BadLinePolicy = STRICT
) -> DataFrame:
    """Read n-gram counts, one row per line, without aggregating duplicate n-grams."""
    return read_tsv(spark, paths, layouts.CountLayout(policy.max_digits), policy)


def read_count_shards(
    spark: SparkSession, paths: PathOrPaths, policy: BadLinePolicy = STRICT
) -> DataFrame:
    """Read n-gram counts with a ``shard_id`` derived from each file's parent directory.

    The ID is parsed from directory names like ``shard_id=7``; otherwise it is a hash of the path.
    """
    layout = layouts.CountLayout(policy.max_digits)
    path = col("_metadata.file_path")
    parent_dir = left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
    explicit_id = substring_index(parent_dir, "/shard_id=", -1).try_cast("long")
    shard_id = coalesce(explicit_id, xxhash64(parent_dir)).alias("shard_id")
    lines = _read_valid_lines(spark, paths, layout, policy).select(shard_id, "line")
    return lines.withColumns(layout.fields()).drop("line")


def read_trigram_stats(
    spark: SparkSession, paths: PathOrPaths, policy: BadLinePolicy = STRICT
) -> DataFrame:
    """Read trigram statistics, one row per line. A trigram usually has one row for each half."""
    return read_tsv(spark, paths, layouts.StatisticsLayout(policy.max_digits), policy)


def read_model(
    spark: SparkSession, paths: PathOrPaths, policy: BadLinePolicy = STRICT
) -> DataFrame:
    """Read a model with ``p`` as a 32-bit float, one row per line, keeping duplicate trigrams."""
    return read_tsv(spark, paths, layouts.MODEL, policy)


def read_scores(spark: SparkSession, paths: PathOrPaths) -> DataFrame:
    """Read a model as written, including out-of-range ``p`` values caused by corrupt counts."""
    return read_tsv(spark, paths, layouts.SCORES, LENIENT)


def read_numbered_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_scores`, but add ``line_no``, the global line number across files in name order.

    The lines are not shuffled. Each file split is numbered as it is read, then offset by the
    number of lines in the preceding splits.
    """
    split = struct("_metadata.file_name", "_metadata.file_block_start").alias("split")
    lines = _read_valid_lines(spark, folder, layouts.SCORES, LENIENT)
    indexed_df = lines.select(
        split, monotonically_increasing_id().alias("position"), "line"
    )
    # Materialize the positions, since a second scan could split the files differently.
    materialized_df = save_table(indexed_df, scratch_path(spark, "lines"))
    split_aggs = count("*").alias("size"), F.max("position").alias("last")
    split_stats = materialized_df.groupBy("split").agg(*split_aggs)
    offset = F.sum("size").over(Window.orderBy("split")) - col("last")
    joined_df = materialized_df.join(
        materialize(split_stats.select("split", offset.alias("offset"))), "split"
    )
    numbered_df = joined_df.select(
        (col("position") + col("offset")).alias("line_no"), "line"
    )
    return numbered_df.withColumns(layouts.SCORES.fields()).drop("line")


def write_tsv(df: DataFrame, path: str, layout: Layout) -> None:
    """Write a new TSV directory. Sorted input stays sorted when the files are read in name order."""
    df.select(layout.line()).write.option(
        "mapreduce.output.basename", OWN_FILE_PREFIX
    ).text(path)


def _read_valid_lines(
    spark: SparkSession, paths: PathOrPaths, layout: Layout, policy: BadLinePolicy
) -> DataFrame:
    lines = spark.read.schema("line string").text(
        to_path_list(paths), recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    is_external = ~col("_metadata.file_name").startswith(OWN_FILE_PREFIX)

    def is_valid(on_corrupt: Column) -> Column:
        validity = when(is_external, layout.well_formed()).when(
            layout.widest().matches(), True
        )
        return validity.otherwise(on_corrupt)

    policy.handle(
        lines.where(~is_valid(lit(False))).withColumn("file_name", path), layout
    )
    error_message = concat(lit(f"damaged {layout.name} file "), path, lit(": "), "line")
    return lines.where(is_valid(raise_error(error_message)))
