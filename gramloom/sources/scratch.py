"""Intermediate tables, written to shared storage so that they survive executor loss.

The root directory is the session's ``spark.checkpoint.dir``. Each run creates its own randomly
named subdirectory and deletes only that subdirectory on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gramloom.session import is_local
from gramloom.sources import files
from gramloom.sources.sizing import TASK_BYTES, fits_broadcast, is_scan
from gramloom.sources.tables import save_table

# Scratch tables are short-lived and fully scanned, so dictionary encoding and statistics are not
# worth their write cost. Plain encoding also makes file size a reasonable proxy for memory usage.
# Zstandard's fastest level compresses text much better than the default codec, and small row
# groups allow a large file to be split across small tasks.
_PLAIN_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(TASK_BYTES),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gramloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope` or run ends."""
    if scope_dir := _scoped_folder.get():
        return files.join(scope_dir, f"{prefix}-{uuid.uuid4().hex}")
    return run_scoped_path(spark, prefix)


def run_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the run ends, ignoring any enclosing scope."""
    return files.join(
        _get_run_folder(spark, get_shared_folder(spark)), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit. Required for long-running jobs."""
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and return a scan of it, unless it is already a scan.

    This truncates the lineage like a checkpoint. Parquet also enables column pruning downstream
    and gives the planner an accurate table size.
    """
    if is_scan(rows):
        return rows
    return save_table(rows, scratch_path(rows.sparkSession, "table"), **_PLAIN_PARQUET)


def materialize_by_order(ngrams: DataFrame) -> DataFrame:
    """Like `materialize`, but with a separate table for each n-gram order ``n``.

    A filter on ``n`` then scans only the matching table and is planned using that table's size.
    """
    if is_scan(ngrams):
        return ngrams
    spark = ngrams.sparkSession
    path = scratch_path(spark, "orders")
    ngrams.write.options(**_PLAIN_PARQUET).partitionBy("n").parquet(path)
    reader = spark.read.schema(ngrams.drop("n").schema)
    order_dfs = [
        reader.parquet(files.join(path, name)).withColumn(
            "n", lit(int(name.removeprefix("n=")))
        )
        for name in files.list_matching_names(spark, files.join(path, "n=*"))
    ]
    if not order_dfs:
        return ngrams.limit(0)
    return reduce(DataFrame.unionByName, order_dfs).select(*ngrams.columns)


def materialize_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `materialize`, but bucketed and sorted by ``key`` so that joins on it avoid a shuffle."""
    rows, spark = materialize(rows), rows.sparkSession
    if fits_broadcast(rows):
        return rows
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    table_name = f"gramloom_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(num_buckets, *key)
        .write.bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name).select(*rows.columns)
    finally:
        # Bucketing requires a catalog table. The scan keeps its bucket spec after the drop.
        spark.sql(f"DROP TABLE {table_name}")


@cache
def _get_run_folder(spark: SparkSession, shared_dir: str) -> str:
    run_dir = files.join(shared_dir, f"gramloom-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir
