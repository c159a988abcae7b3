"""Sessionize typing activity and count the words that a per-session word cache would predict.

Requests less than `SESSION_GAP` apart always share a session, so they are pre-aggregated into time
slots of that length. Only slots are sorted per user, and a user has at most 288 slots per day
regardless of request volume. Timestamps are stored as microseconds.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gramloom.functions.times import to_micros, period_start
from gramloom.operators.skew import lookup
from gramloom.operators.words import with_valid_word
from gramloom.sources.scratch import materialize
from gramloom.sources.store import Table
from gramloom.streaming.requests import OnTimeRequestJob

SESSION_GAP = timedelta(minutes=5)

_SESSION_KEY = ("user_id", "started", "ended")


def _merge_session_changes(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_changes.where(col("sign") != 0)


def _merge_activity(activity: DataFrame) -> DataFrame:
    grouped = activity.groupBy("user_id", "slot", "word")
    return grouped.agg(*_time_range_aggregates(), F.sum("requests").alias("requests"))


SESSIONS = Table(
    "sessions",
    "user_id bigint, first bigint, last bigint, "
    "requests bigint, words bigint, cache_hits bigint, sign bigint",
    _merge_session_changes,
    order="last",
)
ACTIVITY = Table(
    "activity",
    "user_id bigint, slot bigint, word string, first bigint, last bigint, requests bigint",
    _merge_activity,
    order="last",
)


class SessionStream(OnTimeRequestJob):
    """Maintains a table of typing sessions, including those that are still open.

    A request can extend a session or merge two, regardless of their age. A batch recomputes only
    its own users' sessions near its own time range: it retracts each with a row of the opposite
    ``sign`` and appends the updated sessions.
    """

    needs = ("user_id", "next_word")

    def transform(self, stream: DataFrame) -> DataFrame:
        return super().transform(stream.dropna(subset="user_id"))

    def additions(self, requests: DataFrame) -> dict[Table, DataFrame]:
        new_activity = materialize(
            _aggregate_by_slot(with_valid_word(requests, self.rule, "next_word"))
        )
        overlapping = _filter_overlapping(
            self.store.read_unmerged(SESSIONS), new_activity, to_micros(SESSION_GAP)
        )
        affected_sessions = materialize(_merge_session_changes(overlapping))
        prior_activity = _filter_overlapping(
            self.store.read_unmerged(ACTIVITY), affected_sessions
        )
        sessions = _summarize_sessions(
            _sessionize(materialize(prior_activity.unionByName(new_activity)))
        )
        inserts = sessions.withColumn("sign", lit(1))
        retractions = affected_sessions.withColumn("sign", lit(-1))
        return {ACTIVITY: new_activity, SESSIONS: inserts.unionByName(retractions)}

    def result(self) -> DataFrame:
        return self.store.read(SESSIONS).select(
            "user_id",
            timestamp_micros("first").alias("started_at"),
            timestamp_micros("last").alias("ended_at"),
            "requests",
            "words",
            "cache_hits",
        )


def _aggregate_by_slot(requests: DataFrame) -> DataFrame:
    """Aggregate requests to one row per user, slot and word."""
    typed_micros = unix_micros("typed_at")
    slot = unix_micros(period_start(col("typed_at"), SESSION_GAP))
    columns = {
        "slot": slot,
        "first": typed_micros,
        "last": typed_micros,
        "requests": lit(1),
    }
    return _merge_activity(requests.withColumns(columns))


def _filter_overlapping(
    stored_df: DataFrame, reference_df: DataFrame, margin: int = 0
) -> DataFrame:
    """Return stored rows within ``margin`` of their user's time range in ``reference_df``."""

    def overlaps(start: Column | int, end: Column | int) -> Column:
        return (col("last") >= start - margin) & (col("first") <= end + margin)

    earliest, latest = reference_df.agg(*_time_range_aggregates()).first()
    if earliest is None:
        return stored_df.limit(0)
    user_ranges = (
        reference_df.groupBy("user_id")
        .agg(*_time_range_aggregates())
        .toDF("user_id", "start", "end")
    )
    joined = lookup(
        stored_df.where(overlaps(earliest, latest)), user_ranges, ["user_id"]
    )
    return joined.where(overlaps(col("start"), col("end"))).select(*stored_df.columns)


def _sessionize(activity: DataFrame) -> DataFrame:
    """Add the session's ``started`` and ``ended`` times to each activity row."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("first") - lag("last").over(user_window)
    session_start = when(gap.isNull() | (gap > to_micros(SESSION_GAP)), col("first"))
    slots = (
        activity.groupBy("user_id", "slot")
        .agg(*_time_range_aggregates())
        .withColumn("opening", session_start)
        .withColumn("started", F.max("opening").over(user_window))
        .withColumn(
            "ended", F.max("last").over(Window.partitionBy("user_id", "started"))
        )
    )
    return lookup(activity, slots.select("slot", *_SESSION_KEY), ["user_id", "slot"])


def _summarize_sessions(activity: DataFrame) -> DataFrame:
    word_count = when(col("word").isNotNull(), col("requests")).otherwise(0)
    return (
        activity.groupBy(*_SESSION_KEY, "word")
        .agg(F.sum("requests").alias("requests"))
        .groupBy(*_SESSION_KEY)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(word_count).alias("words"),
            (F.sum(word_count) - count("word")).alias("cache_hits"),
        )
        .withColumnsRenamed({"started": "first", "ended": "last"})
    )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]
