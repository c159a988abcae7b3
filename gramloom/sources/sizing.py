"""Query plan inspection and size estimates for choosing an execution strategy."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from gramloom.session import configured
from gramloom.sources import files

SMALL_TABLE_SETTING = "spark.gramloom.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 4 << 20

_LIGHT_NODES = {"LocalRelation", "Filter", "Project", "Union"}

# This much compressed text grows to a few hundred megabytes when a task expands it into n-grams.
TASK_BYTES = 8 << 20

_PIECES_PER_TASK = 4
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_BYTES_TO_SPREAD = 1 << 30


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and worst-case for most joins."""
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and literal tables that the DataFrame reads."""
    leaves = _get_optimized_plan(rows).collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        node
        for node in nodes
        if node.nodeName() in ("LogicalRelation", "LocalRelation")
    )
    sizes = (int(str(relation.stats().sizeInBytes())) for relation in relations)
    # Skip sources of unknown size, which report Spark's very large default.
    return sum(
        size for size in sizes if size != _get_sql_conf(rows).defaultSizeInBytes()
    )


def is_scan(rows: DataFrame) -> bool:
    """Return whether the plan is cheap to recompute: only scans, filters, projections and unions.

    Text files are fully parsed on every read, so they qualify only when small.
    """

    def is_scan_subtree(node) -> bool:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "LogicalRelation":
            return node.relation().toString() == "parquet" or is_small(rows)
        child_nodes = (children.apply(index) for index in range(children.size()))
        return node_name in _LIGHT_NODES and all(map(is_scan_subtree, child_nodes))

    return is_scan_subtree(_get_optimized_plan(rows))


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to process cheaply in a single task."""
    return estimate_bytes(rows) <= _get_small_table_threshold(rows)


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count that balances load with several per task, avoiding tiny ones."""
    max_partitions = _PIECES_PER_TASK * _get_sql_conf(rows).numShufflePartitions()
    return min(
        max_partitions,
        1
        + _PIECES_PER_TASK
        * estimate_bytes(rows)
        // (_get_small_table_threshold(rows) + 1),
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is a scan within the session's broadcast threshold.

    Size estimates for other plans are unreliable, so those are left to adaptive query execution.
    """
    return is_scan(rows) and estimate_bytes(rows) <= get_broadcast_threshold(rows)


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold; negative if broadcasting is disabled."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold()


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition a mid-sized Parquet scan whose splits or row groups would leave most cores idle."""
    size_bytes = estimate_bytes(scan)
    num_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    if num_tasks < 2 or size_bytes > _MAX_BYTES_TO_SPREAD:
        return scan
    paths = scan.inputFiles()
    if 2 * len(paths) > num_tasks:
        return scan
    num_splits = len(paths) + size_bytes // _get_sql_conf(scan).filesOpenCostInBytes()
    num_row_groups = sum(
        files.count_parquet_row_groups(scan.sparkSession, path) for path in paths
    )
    return (
        scan
        if 2 * min(num_splits, num_row_groups) > num_tasks
        else scan.repartition(num_tasks)
    )


def repartition_by_size(
    rows: DataFrame, key: Sequence[str], partition_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition by ``key``, targeting at most about ``partition_bytes`` of input per partition."""
    num_partitions = source_bytes(rows) // partition_bytes
    if num_partitions <= _get_sql_conf(rows).numShufflePartitions():
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)


def limit_task_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task input at about `TASK_BYTES` for this DataFrame.

    Spark sizes tasks by compressed input, which makes them too large for steps that explode rows.
    """
    sql_conf = _get_sql_conf(rows)
    num_partitions = 2 * source_bytes(rows) // TASK_BYTES
    overrides = {
        "spark.sql.shuffle.partitions": max(
            sql_conf.defaultNumShufflePartitions(), num_partitions
        ),
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), TASK_BYTES
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": TASK_BYTES // 8,
    }
    return configured(
        rows.sparkSession, {name: str(value) for name, value in overrides.items()}
    )


def _get_small_table_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
