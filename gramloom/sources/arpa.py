"""Reader and writer for back-off language models in ARPA format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, get, size, split

from gramloom.sources.corpus import PathOrPaths, read_text_corpus
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import sort_for_write, create_literal_table


def write_arpa(model: DataFrame, path: str, order: int) -> None:
    """Write a model with columns ``n, ngram, log_p, log_backoff`` to a new text directory.

    Concatenated in name order, the files form a single ARPA file: a header with the n-gram count
    of each order, one section per order, and an end marker.
    """
    model = materialize(model)
    counts_by_order = dict(model.groupBy("n").count().collect())
    orders = range(1, order + 1)
    header = "\n".join(
        ["\\data\\", *(f"ngram {n}={counts_by_order.get(n, 0)}" for n in orders)]
    )
    # Headings use an empty n-gram so that they sort before the entries of their section.
    heading_rows = [(0, "", header), *((n, "", f"\n\\{n}-grams:") for n in orders)]
    heading_rows.append((order + 1, "", "\n\\end\\"))
    headings = create_literal_table(
        model.sparkSession, heading_rows, "n int, ngram string, heading string"
    )
    entries = model.select("n", "ngram", "log_p", "log_backoff")
    sorted_df = sort_for_write(
        headings.unionByName(entries, allowMissingColumns=True), "n", "ngram"
    )
    # Format the lines after the shuffle, since numbers are smaller in binary than as text.
    line = coalesce("heading", concat_ws("\t", "log_p", "ngram", "log_backoff"))
    sorted_df.select(line).write.text(path)


def read_arpa(spark: SparkSession, paths: PathOrPaths) -> DataFrame:
    """Read the entries of tab-separated ARPA files as ``n, ngram, log_p, log_backoff``."""
    fields = split("line", "\t")
    return (
        read_text_corpus(spark, paths)
        .where(col("line").contains("\t"))
        .select(
            size(split(get(fields, 1), " ")).alias("n"),
            get(fields, 1).alias("ngram"),
            get(fields, 0).cast("double").alias("log_p"),
            get(fields, 2).cast("double").alias("log_backoff"),
        )
    )
