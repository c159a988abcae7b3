"""Streaming jobs over keyboard prediction requests.

A watermark would drop the rows of a late-arriving file, so these jobs keep their state in the
store instead. State tables are sorted by time, stored as microseconds so that Parquet statistics
apply, and each batch reads only the time range that its own rows cover.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    desc,
    size,
    timestamp_micros,
    unix_micros,
    window,
)

from gramloom.functions.times import to_micros, period_start
from gramloom.operators.ranking import top_k_per_group
from gramloom.operators.skew import lookup, match, prefilter_by_keys
from gramloom.operators.suggestions import (
    ContextPartitionedModel,
    prepare_requests,
    suggest,
)
from gramloom.operators.words import WordRule, with_valid_word
from gramloom.sources.scratch import materialize
from gramloom.sources.store import Table
from gramloom.sources.tables import SCHEMAS
from gramloom.streaming.runner import StreamJob

# A request is counted only if it arrives at most this long after it was typed.
MAX_DELAY = timedelta(hours=24)

TRENDING_WORDS = 10
MIN_CONFIRMING_USERS = 3


def _sum_hourly_hits(hours: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("requests", "answered", "hits")]
    return hours.groupBy("hour_start").agg(*sums)


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("start", "word").agg(F.sum("cnt").alias("cnt"))


def _rank_words(counts: DataFrame) -> DataFrame:
    latest_counts = counts.groupBy("window_start", "word").agg(
        F.max("cnt").alias("cnt")
    )
    top_words = top_k_per_group(
        latest_counts, ["window_start"], [desc("cnt"), "word"], TRENDING_WORDS
    )
    return top_words.select("window_start", "place", "word", "cnt")


def _earliest_per_user(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("word", "user_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )


_OBSERVATION_SCHEMA = "word string, user_id bigint, arrived_at timestamp"

COUNTED_REQUESTS = Table(
    "counted_requests", "request_id bigint, arrived bigint", order="arrived"
)
HOURLY_HITS = Table(
    "hourly_hits",
    "hour_start timestamp, requests bigint, answered bigint, hits bigint",
    _sum_hourly_hits,
)
WINDOW_WORD_COUNTS = Table(
    "window_uses", "start bigint, word string, cnt bigint", _sum_window_counts, "start"
)
RANKINGS = Table(
    "rankings",
    "window_start timestamp, place int, word string, cnt bigint",
    _rank_words,
)
WORD_OBSERVATIONS = Table("sightings", _OBSERVATION_SCHEMA, _earliest_per_user)
UNCONFIRMED_OBSERVATIONS = Table("unconfirmed", _OBSERVATION_SCHEMA, _earliest_per_user)
CONFIRMED_WORDS = Table(
    "confirmed", "word string, first_at timestamp, confirmed_at timestamp"
)


def filter_to_time_range(
    stored_df: DataFrame, batch_df: DataFrame, time_col: str
) -> DataFrame:
    """Filter stored rows to the batch's min-to-max range of ``time_col``, inclusive."""
    return stored_df.where(
        col(time_col).between(*batch_df.agg(F.min(time_col), F.max(time_col)).first())
    )


class OnTimeRequestJob(StreamJob):
    """Base job for requests that arrived within `MAX_DELAY` of being typed, deduplicated by id.

    Lateness depends only on a row's own timestamps, not on batch sizes or file order.
    A redelivered request is an exact duplicate of the row, with the same ``arrived_at``.
    """

    schema = SCHEMAS["prediction_requests"]
    needs: tuple[str, ...]

    def transform(self, stream: DataFrame) -> DataFrame:
        arrival_micros = unix_micros("arrived_at")
        on_time = stream.where(
            (arrival_micros - unix_micros("typed_at")).between(0, to_micros(MAX_DELAY))
        )
        return on_time.select(
            "request_id", arrival_micros.alias("arrived"), "typed_at", *self.needs
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        counted_requests = filter_to_time_range(
            self.store.read(COUNTED_REQUESTS), batch_df, "arrived"
        )
        new_requests = materialize(
            match(batch_df.distinct(), counted_requests, ["request_id"], "anti")
        )
        if not new_requests.isEmpty():
            self.store.commit(
                batch_name,
                add={COUNTED_REQUESTS: new_requests, **self.additions(new_requests)},
            )

    @abstractmethod
    def additions(self, requests: DataFrame) -> dict[Table, DataFrame]:
        """Return the rows to append to each of the job's tables for new, deduplicated requests."""


class HitRateStream(OnTimeRequestJob):
    """Generates suggestions from a model and counts, per hour, how often one was the next word."""

    needs = ("left_text", "typed_prefix", "next_word")

    def __init__(
        self, spark: SparkSession, output: str, rule: WordRule, model: DataFrame
    ) -> None:
        super().__init__(spark, output, rule)
        self.model = ContextPartitionedModel(model)

    def additions(self, requests: DataFrame) -> dict[Table, DataFrame]:
        prepared = materialize(prepare_requests(requests, self.rule))
        hourly_hits = (
            suggest(prepared, self.model.for_contexts(prepared))
            .groupBy(
                period_start(col("typed_at"), timedelta(hours=1)).alias("hour_start")
            )
            .agg(
                count("*").alias("requests"),
                count_if(size("suggestions") > 0).alias("answered"),
                count_if(array_contains("suggestions", col("next_word"))).alias("hits"),
            )
        )
        return {HOURLY_HITS: hourly_hits}

    def result(self) -> DataFrame:
        return self.store.read(HOURLY_HITS)


class TrendingStream(OnTimeRequestJob):
    """Ranks the most frequently entered words in 24-hour windows that slide every six hours.

    Counts never decrease, so a window's top words are among its previous top words and the words
    in the batch. Only the counts of those words need to be summed.
    """

    needs = ("next_word",)

    def additions(self, requests: DataFrame) -> dict[Table, DataFrame]:
        new_counts = materialize(
            with_valid_word(requests, self.rule, "next_word")
            .dropna(subset="word")
            .groupBy(window("typed_at", "24 hours", "6 hours"), "word")
            .agg(count("*").alias("cnt"))
            .select(unix_micros("window.start").alias("start"), "word", "cnt")
        )
        stored_counts = filter_to_time_range(
            self.store.read_unmerged(WINDOW_WORD_COUNTS), new_counts, "start"
        )
        totals = _sum_window_counts(
            prefilter_by_keys(
                stored_counts, new_counts.select("start", "word")
            ).unionByName(new_counts)
        )
        updated_counts = totals.withColumn("window_start", timestamp_micros("start"))
        return {WINDOW_WORD_COUNTS: new_counts, RANKINGS: _rank_words(updated_counts)}

    def result(self) -> DataFrame:
        return self.store.read(RANKINGS)


class NewWordStream(StreamJob):
    """Reports a word missing from ``known_words`` once enough distinct users have entered it.

    A word is added to `CONFIRMED_WORDS` exactly once, by the batch that confirms it. Late rows are
    always counted, and duplicates have no effect because only each user's first entry is kept.
    A batch never reads `WORD_OBSERVATIONS`, only observations made before a word was confirmed.
    """

    schema = SCHEMAS["prediction_requests"]

    def __init__(
        self, spark: SparkSession, output: str, rule: WordRule, known_words: DataFrame
    ) -> None:
        super().__init__(spark, output, rule)
        self.known = materialize(known_words)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("next_word", "user_id", "arrived_at").dropna()

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        valid_words = with_valid_word(batch_df, self.rule, "next_word").dropna(
            subset="word"
        )
        observations = materialize(
            _earliest_per_user(lookup(valid_words, self.known, ["word"], "anti"))
        )
        candidates = materialize(
            lookup(observations, self.store.read(CONFIRMED_WORDS), ["word"], "anti")
        )
        stored_unconfirmed = self.store.read_unmerged(UNCONFIRMED_OBSERVATIONS)
        prior_observations = match(
            stored_unconfirmed, candidates.select("word").distinct(), ["word"], "semi"
        )
        confirmed = materialize(
            _compute_confirmations(
                _earliest_per_user(prior_observations.unionByName(candidates))
            )
        )
        unconfirmed = lookup(candidates, confirmed.select("word"), ["word"], "anti")
        changes = {
            WORD_OBSERVATIONS: observations,
            UNCONFIRMED_OBSERVATIONS: unconfirmed,
            CONFIRMED_WORDS: confirmed,
        }
        self.store.commit(batch_name, add=changes)

    def result(self) -> DataFrame:
        """Return confirmed words with their user counts and timestamps, from all observations."""
        observations = self.store.read(WORD_OBSERVATIONS)
        user_counts = observations.groupBy("word").agg(
            count("arrived_at").alias("users")
        )
        return user_counts.join(_compute_confirmations(observations), "word")


def _compute_confirmations(sightings: DataFrame) -> DataFrame:
    return (
        top_k_per_group(sightings, ["word"], ["arrived_at"], MIN_CONFIRMING_USERS)
        .groupBy("word")
        .agg(
            count("*").alias("witnesses"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("confirmed_at"),
        )
        .where(col("witnesses") == MIN_CONFIRMING_USERS)
        .drop("witnesses")
    )
