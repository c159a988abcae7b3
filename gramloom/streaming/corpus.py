"""Streaming jobs that ingest corpus text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gramloom.jobs.updates import COUNTS, add_text
from gramloom.operators.counts import merge_counts, ngram_counts
from gramloom.operators.model import get_best_next_words, score_counts
from gramloom.operators.words import extract_words
from gramloom.sources.scratch import materialize_by_order
from gramloom.sources.store import Table
from gramloom.sources.tables import SCHEMAS
from gramloom.streaming.runner import StreamJob

BEST_WORDS = Table("best_words", "w1 string, w2 string, w3 string, p double")


class CountStream(StreamJob):
    """Maintains n-gram counts over a stream of corpus lines, deduplicated by ``line_id``.

    A line can be redelivered at any time, so deduplication uses no watermark. The IDs are the only
    streaming state: counts are kept in the store, and each micro-batch appends only its own.
    """

    schema = SCHEMAS["corpus_lines"]

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("line_id", "book_id", "line").dropDuplicates(["line_id"])

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        add_text(self.store, batch, batch_df, self.rule, once_per_id=True)

    def result(self) -> DataFrame:
        return self.store.read(COUNTS)


class ModelRefreshStream(StreamJob):
    """Publishes the best next word for each context as dataset records arrive.

    Every probability depends on the total word count, so each micro-batch rescores all contexts
    from the merged counts and stores those counts for the next batch. This avoids recounting text
    or merging a part twice. The trigger interval controls the refresh frequency.
    """

    schema = SCHEMAS["ngram_records"]

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("line")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        batch_counts = ngram_counts(extract_words(batch_df, self.rule))
        counts = materialize_by_order(
            merge_counts(self.store.read(COUNTS).unionByName(batch_counts))
        )
        best_words = get_best_next_words(score_counts(counts))
        self.store.commit(batch, replace={COUNTS: counts, BEST_WORDS: best_words})

    def result(self) -> DataFrame:
        return self.store.read(BEST_WORDS)
