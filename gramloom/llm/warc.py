"""Read and write web archives (ISO 28500, WARC 1.1) with one gzip member per record.

Tasks open files through PyArrow, so a folder can be on any file system that both PyArrow and Spark
support, such as ``hdfs:``, ``s3:``, ``gs:`` or a mounted ``file:``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gramloom.llm import warc_records
from gramloom.llm.rows import materialize_and_clean_shuffle
from gramloom.operators.skew import lookup
from gramloom.sources import files
from gramloom.sources.shipping import ship_library

SUFFIX = ".warc.gz"

_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return the count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records without a body. All rows with that largest id
    are responses, and a null id is never the largest. A null URL is written as an empty string, and
    control characters in URLs are percent-encoded. Ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` headers.

    Each task writes a hidden temporary file and renames it on completion, so a retried task
    overwrites its own output. A ``_SUCCESS`` marker is written once the folder is complete.
    """
    spark = pages.sparkSession
    files.require_absent(spark, folder)
    ship_library(spark)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with_originals = lookup(
        hashed_pages,
        materialize_and_clean_shuffle(originals.drop("copies")),
        ["content"],
        "left",
    )
    write_partition = partial(
        _write_file,
        folder=fs.makeQualified(hadoop_path).toUri().toASCIIString(),
        date=(date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    record_counts = with_originals.drop("content").mapInArrow(
        write_partition, "records bigint"
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    files.publish_note(spark, folder, "_SUCCESS", "")
    return total


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all records from the `SUFFIX` files in a folder or glob, regardless of file size.

    Files are divided into splits of ``split_bytes``, and each task reads the records that start in
    its splits. Each row has ``file``, ``offset``, ``record_type``, ``url``, the ``headers`` and
    ``http_headers`` maps with lowercase keys, the raw ``payload``, and its base32 SHA-1 in
    ``payload_digest``. A corrupt file fails the job, so records are never dropped silently.
    """
    ship_library(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    archives = listing.select(col("_metadata.file_path").alias("file"), "length")
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = materialize_and_clean_shuffle(
        archives.where(col("length") > 0).withColumn("start", split_starts)
    )
    split_end = least(col("start") + split_bytes, "length")
    num_splits, total_bytes = splits.agg(
        F.count("*"), F.sum(split_end - col("start"))
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / split_bytes),
    )
    partitioned_splits = splits.select("file", "start", split_end).repartition(
        max(1, min(num_tasks, num_splits))
    )
    return partitioned_splits.mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
    return FileSystem.from_uri(f"s3{uri[3:]}" if uri.startswith("s3a:") else uri)


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[offset : offset + 256]
        for batch in batches
        for offset in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    fs, output_dir = _resolve_filesystem(folder)
    temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(warc_records.encode_page_record(date=date, **page))
            count += 1
    fs.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():05d}{SUFFIX}"
    )
    yield pa.record_batch({"records": [count]})


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for uri, start, stop in chain.from_iterable(
        zip(*b.to_pydict().values()) for b in batches
    ):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as source:
            for record in warc_records.ArchiveReader(source, uri).records_starting_in(
                start, stop
            ):
                http_headers, payload = record.http_message()
                rows.append(
                    {
                        "file": uri,
                        "offset": record.offset,
                        "record_type": record.headers.get("warc-type"),
                        "url": record.headers.get("warc-target-uri"),
                        "headers": record.headers,
                        "http_headers": http_headers,
                        "payload": payload,
                        "payload_digest": warc_records.compute_payload_digest(payload),
                    }
                )
                batch_bytes += len(record.block) + record.end - record.offset
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
