"""Base class for streaming jobs, providing a file source, a checkpoint and a table store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gramloom.operators.words import WordRule
from gramloom.session import is_local
from gramloom.sources import files
from gramloom.sources.scratch import scratch_path, scratch_scope
from gramloom.sources.sizing import rebalance_scan
from gramloom.sources.store import Store

STREAM_DEFAULTS = {
    # RocksDB keeps state on the executors' disks instead of their heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum input size per micro-batch. A larger file is processed as a batch of its own.
BATCH_BYTES = 16 << 30

# A reader of a job's table must finish within this many batches, or its files may be deleted.
RETAINED_BATCHES = 8

_BATCH_PREFIX = "micro-batch-"


class StreamJob(ABC):
    """Streams Parquet files from a directory and incrementally updates the tables under ``output``.

    On restart, Spark replays the unfinished micro-batch from its checkpoint with the same batch id.
    Store commits are idempotent per batch name, so every row is processed exactly once.
    """

    schema: str

    def __init__(self, spark: SparkSession, output: str, rule: WordRule) -> None:
        self.spark = spark
        self.rule = rule
        self.store = Store(
            spark, files.join(output, "tables"), kept_batches=RETAINED_BATCHES
        )
        self._checkpoint = files.join(output, "checkpoint")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful Spark operators."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Commit a materialized, non-empty micro-batch of `transform` output as ``batch_name``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query, polling for files every ``interval`` or, if unset, until caught up."""
        has_run = (self.store.last_batch() or "").startswith(_BATCH_PREFIX)
        if has_run and not files.exists(self.spark, self._checkpoint):
            # Batch ids would reset, and the store would skip new batches as already committed.
            raise FileNotFoundError(
                f"the stream's checkpoint is missing: {self._checkpoint}"
            )
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        defaults = dict(STREAM_DEFAULTS)
        if is_local(self.spark):
            # State partitions are never coalesced, and 200 is too many for a single machine.
            num_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(num_cores)
        with _apply_conf_defaults(self.spark, defaults):
            return writer.start()

    def catch_up(self, input_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that stateful operators run exactly once. Read it back through
        # the job's own session, because the stream's session has adaptive execution disabled.
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            materialized_df = self.spark.read.schema(batch_df.schema).parquet(path)
            batch_name = f"{_BATCH_PREFIX}{batch_id}"
            if not self.store.has_batch(batch_name) and not materialized_df.isEmpty():
                self.apply(rebalance_scan(materialized_df), batch_name)


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a starting query inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
