"""Backfill a streaming job by replaying a table in arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from gramloom.streaming.runner import StreamJob


def split_by_arrival(df: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split rows by ``arrived_at`` into consecutive batches of roughly equal size."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    arrival_micros = unix_micros("arrived_at")
    quantiles = df.select(arrival_micros.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    boundaries = [
        timestamp_micros(lit(int(quantile))) for quantile in sorted(set(quantiles))
    ]
    after_boundary = [
        lit(True),
        *(col("arrived_at") > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.where(after_start & ~after_end)
        for after_start, after_end in pairwise(after_boundary)
    ]


def replay(
    job: StreamJob, df: DataFrame, input_dir: str, num_batches: int = 3
) -> DataFrame:
    """Append the rows to ``input_dir`` in batches and return the job's final result.

    The job stops after each batch and restarts from its checkpoint for the next one.
    """
    for batch_df in split_by_arrival(df, num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(input_dir)
    return job.result()
