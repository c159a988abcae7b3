"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from gramloom.llm.arrays import (
    CHUNK_BYTES,
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
)
from gramloom.llm.rows import materialize_and_clean_shuffle, text_or_empty
from gramloom.llm.tokens import TOKEN_TYPE, encoder_for
from gramloom.sources.shipping import ship_library

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces of up to ``capacity`` tokens.

    Each output row has ``doc_id``, the index ``piece``, its ``start`` and ``length`` within the
    document's tokens, and ``ids``: those tokens as little-endian unsigned 32-bit integers. A null
    or empty text produces one piece containing only the end token. Duplicate rows each produce
    their own pieces.

    ``tokenizer_path`` is a `tokenizers` JSON file on the driver. ``by_word`` produces the same ids
    several times faster, provided that the tokenizer discards whitespace.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenize = partial(
        _pieces,
        definition=definition,
        by_word=by_word,
        end_id=end_id,
        capacity=capacity,
    )
    return docs.select(col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_at_once: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces are repartitioned round-robin, so every task gets the same distribution of lengths
    regardless of corpus order or skew. Each task packs them with `best_two_fit`, in batches of one
    to two times ``pieces_at_once`` to bound memory use. Every ``length`` must be between 1 and
    ``capacity``.
    """
    ship_library(pieces.sparkSession)
    pieces = materialize_and_clean_shuffle(pieces.drop("sequence_id", "offset"))
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tasks = max(1, min(shuffle_partitions, pieces.count() // pieces_at_once))
    schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    pack = partial(
        _pack_batches, capacity=capacity, lot_size=pieces_at_once, tasks=tasks
    )
    # Sort by a hash to mix the rows while keeping assignments deterministic across task retries.
    shuffled = pieces.repartition(tasks).sortWithinPartitions(
        xxhash64("doc_id", "piece", "length")
    )
    return shuffled.mapInArrow(pack, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` per ``sequence_id``, listing its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def best_two_fit(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Pack the lengths into bins with the Best Two Fit heuristic, and yield each bin.

    A bin is filled greedily with the longest item that fits. Its smallest item is then swapped for
    the best-fitting pair of unpacked items, if that leaves less free space. See Friesen and
    Langston, "Analysis of a compound bin packing algorithm".
    """
    pool = _ItemPool(lengths)
    if pool.lengths and not 1 <= pool.lengths[0] <= pool.lengths[-1] <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    while pool.lengths:
        items, free_space = [], capacity
        while length := pool.longest_within(free_space):
            items.append(pool.take(length))
            free_space -= length
        # Never swap out a bin's only item: it is the longest, and so the hardest to place.
        pair = (
            pool.best_pair(free_space + items[-1])
            if free_space and len(items) > 1
            else ()
        )
        if sum(pair) > items[-1]:
            pool.put_back(items.pop())
            items += map(pool.take, pair)
        yield items


class _ItemPool:
    """A multiset of unpacked items, stored as sorted distinct lengths with a count for each."""

    def __init__(self, lengths: Iterable[int]) -> None:
        self._counts = Counter(lengths)
        self.lengths = sorted(self._counts)

    def longest_within(self, limit: int) -> int:
        index = bisect_right(self.lengths, limit)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, limit: int) -> tuple[int, ...]:
        best, best_total = (), 0
        for shorter in self.lengths[: bisect_right(self.lengths, limit // 2)]:
            longer = self.longest_within(limit - shorter)
            if shorter + longer > best_total and (
                longer > shorter or self._counts[shorter] > 1
            ):
                best = (longer, shorter)
                best_total = shorter + longer
                if best_total == limit:
                    break
        return best

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1


def _pieces(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads, since Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = encoder_for(definition.value, by_word)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[1], 8 * CHUNK_BYTES)
    ):
        ids, bounds = encoder.encode(docs[1])
        ids = np.insert(ids, bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        piece_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        yield pa.record_batch(
            {
                "doc_id": docs[0].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": piece_bytes.cast(pa.binary()),
            }
        )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], capacity: int, lot_size: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId()
    for table in _rebatch(batches, lot_size):
        lengths = table["length"].to_numpy()
        bins = list(best_two_fit(lengths.tolist(), capacity))
        slot_lengths = np.concatenate(bins)
        bin_sizes = np.array([len(items) for items in bins])
        slot_starts = lengths_to_offsets(slot_lengths)
        offsets = slot_starts[:-1] - np.repeat(
            slot_starts[lengths_to_offsets(bin_sizes)[:-1]], bin_sizes
        )
        sequence_ids = next_id + tasks * np.repeat(np.arange(len(bins)), bin_sizes)
        next_id += tasks * len(bins)
        row_to_slot = np.empty(len(slot_lengths), np.int64)
        row_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
            slot_lengths, kind="stable"
        )
        packed = table.append_column("sequence_id", pa.array(sequence_ids[row_to_slot]))
        yield from packed.append_column(
            "offset", pa.array(offsets[row_to_slot])
        ).to_batches()


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows.

    The last table also includes the remainder, because a small batch would pack poorly.
    """
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= 2 * batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        pending = table.to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)
