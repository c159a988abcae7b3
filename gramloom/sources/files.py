"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(root: str, *names: str) -> str:
    """Append path segments to the path or URI ``root``."""
    return "/".join([root.rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that a job can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def iter_attempt_paths(path: str) -> Iterator[str]:
    """Yield the path, then the ``.retry-N`` paths that retries use to avoid overwriting output."""
    return itertools.chain(
        [path], (f"{path.rstrip('/')}.retry-{n}" for n in itertools.count(1))
    )


def next_attempt_path(spark: SparkSession, path: str) -> str:
    """Return the first path from `iter_attempt_paths` that does not exist."""
    return next(
        attempt for attempt in iter_attempt_paths(path) if not exists(spark, attempt)
    )


def find_usable_attempt_path(spark: SparkSession, path: str) -> str:
    """Return the first path from `iter_attempt_paths` that is complete or does not exist."""
    return next(
        p
        for p in iter_attempt_paths(path)
        if is_complete(spark, p) or not exists(spark, p)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def count_parquet_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in the Parquet file at a percent-encoded URI."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_note(spark: SparkSession, folder: str, name: str, content: str) -> None:
    """Write a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve_hadoop_path(
        spark, join(folder, f".draft-{uuid.uuid4().hex}")
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(content.encode()))
    if not fs.rename(temp_path, resolve_hadoop_path(spark, join(folder, name))[1]):
        raise OSError(f"could not publish {join(folder, name)}")
