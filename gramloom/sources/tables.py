"""Schemas and readers for the input Parquet tables, and writers for typed results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gramloom.sources import files

SCHEMAS = {
    "books": "book_id bigint, title string, genre string, pub_year int, withdrawn_at timestamp",
    "corpus_lines": (
        "line_id bigint, book_id bigint, line_no bigint, line string, arrived_at timestamp"
    ),
    "count_lines": "shard_id bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
    "heldout_lines": "heldout_id bigint, genre string, line string",
    "model_lines": "file_name string, line string",
    "ngram_records": "record_key bigint, file_name string, line string, arrived_at timestamp",
    "prediction_requests": (
        "request_id bigint, user_id bigint, typed_at timestamp, arrived_at timestamp, "
        "left_text string, typed_prefix string, next_word string"
    ),
    "stat_lines": "folder string, line string",
    "stop_words": "word string",
}

# Spark zero-pads part numbers to five digits, so file names sort incorrectly beyond this count.
MAX_ORDERED_FILES = 100_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def save_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and return a scan of it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_by_range(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Range-partition by ``key``, capped at `MAX_ORDERED_FILES` so that file names sort in order."""
    if (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_FILES
    ):
        return rows.repartitionByRange(*key)
    return rows.repartitionByRange(MAX_ORDERED_FILES, *key)


def sort_for_write(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the DataFrame so that its output files are globally sorted when read in name order."""
    return repartition_by_range(rows, *order).sortWithinPartitions(*order)


def write_sorted(rows: DataFrame, path: str, *order: Column | str) -> DataFrame:
    """Write a new, globally sorted Parquet table and return a scan of it.

    Row group min/max statistics then let lookups on the leading sort columns skip nearly all of
    the table.
    """
    return save_table(sort_for_write(rows, *order), path)


def write_partitioned(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write a new Parquet table partitioned by a non-null column and return a scan of it."""
    rows.write.partitionBy(partition_col).parquet(path, compression="zstd")
    scan = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # Spark writes empty strings to the null partition, so restore them on read.
    return scan.fillna("", partition_col).select(*rows.columns)
