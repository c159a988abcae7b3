"""Incremental updates to stored counts and records: batch ingestion and book retraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from gramloom.operators.counts import (
    COUNT_KEY,
    COUNT_SCHEMA,
    merge_counts,
    ngram_counts,
)
from gramloom.operators.ranking import first_per_group
from gramloom.operators.skew import lookup
from gramloom.operators.words import WordRule, extract_words
from gramloom.sources import layouts
from gramloom.sources.scratch import materialize, scratch_scope
from gramloom.sources.store import Store, Table
from gramloom.sources.tables import SCHEMAS

_DEDUPLICATE_BY_ID_KEY = "each_line_id_once"


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each key, breaking ties by the greatest serialized line."""
    order_by = [desc("arrived_at"), layouts.RECORDS.line().desc()]
    return first_per_group(records, ["record_key"], order_by)


def net_counts(counts: DataFrame) -> DataFrame:
    """Sum positive and negative count deltas, dropping n-grams whose net count is zero."""
    return merge_counts(counts).where(col("cnt") != 0)


COUNTS = Table("counts", COUNT_SCHEMA, net_counts)
MALFORMED_COUNTS = Table("malformed_counts", SCHEMAS["count_lines"])
RETRACTED_BOOKS = Table("retracted_books", "book_id bigint")
RECORDS = Table(
    "records",
    "record_key bigint, ngram string, pub_year int, occurrences bigint, pages bigint, "
    "volumes bigint, arrived_at timestamp",
    latest_records,
)
MALFORMED_RECORDS = Table("malformed_records", SCHEMAS["ngram_records"])


def upsert_records(store: Store, batch_id: str, raw_records: DataFrame) -> bool:
    """Upsert a batch of raw records. Malformed ones are quarantined and never overwrite a row.

    The resulting table does not depend on how the records are batched or ordered.
    """
    changes = {
        RECORDS: latest_records(layouts.RECORDS.parse(raw_records)),
        MALFORMED_RECORDS: layouts.RECORDS.malformed(raw_records),
    }
    return store.commit(batch_id, add=changes)


def add_count_lines(
    store: Store,
    batch_id: str,
    lines: DataFrame,
    max_digits: int = layouts.DEFAULT_DIGITS,
) -> bool:
    """Add count lines to the counts table, quarantining any malformed or over ``max_digits``."""
    layout = layouts.CountLayout(max_digits)
    changes = {
        COUNTS: merge_counts(layout.parse(lines)),
        MALFORMED_COUNTS: layout.malformed(lines),
    }
    return store.commit(batch_id, add=changes)


def add_text(
    store: Store,
    batch_id: str,
    corpus: DataFrame,
    rule: WordRule,
    once_per_id: bool = False,
) -> bool:
    """Add the n-gram counts of new text to the counts table. Idempotent per ``batch_id``.

    If the corpus has a ``book_id`` column, lines from previously retracted books are excluded.
    ``once_per_id`` declares that the caller deduplicates by ``line_id``. The setting is saved in
    the store's metadata so that retractions deduplicate the same way, and batches with a
    different setting are rejected.
    """
    if store.facts().get(_DEDUPLICATE_BY_ID_KEY, once_per_id) != once_per_id:
        raise ValueError(
            f"{store.root} counts its lines with once_per_id={not once_per_id}"
        )
    if "book_id" in corpus.columns:
        corpus = lookup(corpus, store.read(RETRACTED_BOOKS), ["book_id"], "anti")
    counts = ngram_counts(extract_words(corpus, rule))
    return store.commit(
        batch_id, add={COUNTS: counts}, facts={_DEDUPLICATE_BY_ID_KEY: once_per_id}
    )


def retract_books(
    store: Store, corpus: DataFrame, books: DataFrame, rule: WordRule
) -> bool:
    """Subtract the books' lines from the stored counts. Return whether any was newly retracted.

    The table is rewritten so that its current files no longer contain n-grams unique to those
    books. The book IDs are recorded in the same commit, which makes retraction idempotent.

    A duplicate line is subtracted as many times as `add_text` counted it. If any count would still
    become negative, the lines do not match those counted, so `ValueError` is raised and nothing is
    committed.
    """
    with scratch_scope(store.spark):
        retracted = store.read(RETRACTED_BOOKS)
        pending = materialize(
            books.select("book_id").distinct().join(retracted, "book_id", "anti")
        )
        if pending.isEmpty():
            return False
        lines = lookup(corpus, pending, ["book_id"], "semi")
        if store.facts().get(_DEDUPLICATE_BY_ID_KEY):
            lines = lines.select("line_id", "line").distinct()
        deltas = ngram_counts(extract_words(lines, rule), weights={"cnt": lit(-1)})
        remaining = materialize(
            net_counts(store.read_unmerged(COUNTS).unionByName(deltas))
        )
        if negative_row := remaining.where(col("cnt") < 0).first():
            raise ValueError(
                f"these lines were not all counted: {negative_row.asDict()} would remain"
            )
        batch_id = f"retraction-{uuid.uuid4().hex}"
        return store.commit(
            batch_id, add={RETRACTED_BOOKS: pending}, replace={COUNTS: remaining}
        )


def get_count_changes(store: Store, since: str) -> DataFrame:
    """Return each n-gram's ``old_cnt`` as of batch ``since`` and current ``cnt``; 0 if absent."""
    old_counts = store.read(COUNTS, as_of=since).withColumnRenamed("cnt", "old_cnt")
    combined = old_counts.unionByName(store.read(COUNTS), allowMissingColumns=True)
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("old_cnt", "cnt")]
    return combined.groupBy(*COUNT_KEY).agg(*sums)
