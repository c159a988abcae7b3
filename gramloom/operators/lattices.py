"""Running a dynamic programming solver over many lattices, stored as one row per edge."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gramloom.sources.shipping import ship_library

_RESULTS_PER_BATCH = 1024

Solver = Callable[[object, Iterable[tuple]], Iterable[tuple]]


def solve_lattices(edges: DataFrame, solver: Solver, schema: str) -> DataFrame:
    """Group edges by the first column, the lattice key, and return the rows ``solver`` yields.

    The solver receives the key and the remaining columns as sorted tuples. Edges are streamed from
    Spark's sort, so a lattice is never fully loaded into memory. Only string columns may be null.
    """
    ship_library(edges.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = groupby(
            chain.from_iterable(map(_iter_row_tuples, batches)), itemgetter(0)
        )
        results = chain.from_iterable(
            solver(key, (row[1:] for row in rows)) for key, rows in lattices
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_edges = edges.repartition(edges.columns[0]).sortWithinPartitions(
        *edges.columns
    )
    return sorted_edges.mapInArrow(solve_partition, schema)


def _iter_row_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )
