"""Table maintenance plans: loading, merging, updating and auditing stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gramloom.jobs import loads, updates
from gramloom.operators.audit import audit_partial_stats, audit_shards
from gramloom.operators.counts import with_ngram_text
from gramloom.operators.model import compare_models, score_counts
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs, output_path
from gramloom.sources import layouts
from gramloom.sources.sizing import rebalance_scan
from gramloom.sources.store import Store
from gramloom.streaming.replay import split_by_arrival


def load_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count shards into a typed table where each n-gram order can be read separately."""
    shards_path = Inputs(spark, data_dir).as_text_files(
        "count_lines", folder_per="shard_id"
    )
    return loads.load_counts(spark, shards_path, output_path(spark, "counts"))


LOAD_STORED_COUNTS_SQL = sql.COUNT_ROWS


def load_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model files into a typed table, deduplicating by trigram and flagging conflicts."""
    model_path = Inputs(spark, data_dir).as_text_files("model_lines")
    return loads.load_model(spark, model_path, output_path(spark, "model"))


LOAD_STORED_MODEL_SQL = f"""
SELECT w1, w2, w3, max(m.p) AS p, count(*) AS copies, count(DISTINCT m.p) > 1 AS conflicting
FROM ({sql.MODEL_ROWS}) m GROUP BY w1, w2, w3"""


def merge_count_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the count shards into one table, recording how many shards contain each n-gram."""
    shards_path = Inputs(spark, data_dir).as_text_files(
        "count_lines", folder_per="shard_id"
    )
    return with_ngram_text(
        loads.merge_count_shards(spark, shards_path, output_path(spark, "counts"))
    )


MERGE_COUNT_SHARDS_SQL = f"""
SELECT n, {sql.NGRAM} AS ngram, sum(cnt)::BIGINT AS cnt, count(DISTINCT shard_id) AS shards
FROM ({sql.COUNT_ROWS}) GROUP BY 1, 2"""


def merge_stat_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the numerator and denominator files into a typed table of six counts per trigram."""
    stats_path = Inputs(spark, data_dir).as_text_files(
        "stat_lines", folder_per="folder"
    )
    return loads.load_statistics(spark, stats_path, output_path(spark, "statistics"))


MERGE_STAT_HALVES_SQL = sql.STORED_STATS


def upsert_ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the n-gram records in batches and return the latest record for each key."""
    store = Store(spark, output_path(spark, "records"))
    for index, batch in enumerate(
        split_by_arrival(Inputs(spark, data_dir).table("ngram_records"))
    ):
        updates.upsert_records(store, f"delivery-{index}", batch)
    return store.read(updates.RECORDS)


UPSERT_NGRAM_RECORDS_SQL = f"""
SELECT * EXCLUDE (line) FROM ({sql.RECORD_ROWS})
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY arrived_at DESC, line DESC) = 1"""


def upsert_new_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the corpus to the stored counts in batches and return old and new counts per n-gram."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_path(spark, "counts"))
    updates.add_count_lines(store, "start", inputs.text("count_lines"))
    for index, batch in enumerate(split_by_arrival(inputs.table("corpus_lines"))):
        updates.add_text(store, f"text-{index}", rebalance_scan(batch), inputs.rule)
    added_count = (col("cnt") - col("old_cnt")).alias("added")
    changes = with_ngram_text(updates.get_count_changes(store, since="start"))
    return changes.select("n", "ngram", "old_cnt", added_count, "cnt")


UPSERT_NEW_COUNTS_SQL = f"""
SELECT n, ngram, coalesce(stored, 0) AS old_cnt, coalesce(fresh, 0) AS added, old_cnt + added AS cnt
FROM (SELECT n, {sql.NGRAM} AS ngram, cnt AS stored FROM ({sql.STORED_COUNTS}))
FULL JOIN (SELECT n, {sql.NGRAM} AS ngram, cnt AS fresh FROM ({sql.CORPUS_COUNTS}))
USING (n, ngram)"""


def retract_withdrawn_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract withdrawn books from the corpus count table and return the changed counts."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_path(spark, "counts"))
    updates.add_text(store, "corpus", inputs.text("corpus_lines"), inputs.rule)
    withdrawn_books = inputs.table("books").where(col("withdrawn_at").isNotNull())
    updates.retract_books(
        store, inputs.table("corpus_lines"), withdrawn_books, inputs.rule
    )
    removed_count = (col("old_cnt") - col("cnt")).alias("removed")
    changes = with_ngram_text(updates.get_count_changes(store, since="corpus")).where(
        "old_cnt > cnt"
    )
    return changes.select("n", "ngram", removed_count, col("cnt").alias("remaining"))


RETRACT_WITHDRAWN_BOOKS_SQL = f"""
SELECT n, {sql.NGRAM} AS ngram, count(withdrawn_at) AS removed, count(*) - removed AS remaining
FROM ({sql.occurrences(sql.CORPUS_WORDS)}) LEFT JOIN books USING (book_id)
GROUP BY 1, 2 HAVING removed > 0"""


def audit_count_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality report for each stored count shard."""
    return audit_shards(Inputs(spark, data_dir).text("count_lines"))


AUDIT_COUNT_SHARDS_SQL = f"""
WITH summed AS MATERIALIZED (
    SELECT shard_id, n, w1, w2, w3, {sql.NGRAM} AS ngram, sum(cnt) AS cnt, count(*) AS lines
    FROM ({sql.COUNT_ROWS}) GROUP BY shard_id, n, w1, w2, w3),
checks AS (
    SELECT g.shard_id, count(*) FILTER (g.lines > 1) AS repeated,
        sum(g.cnt) FILTER (g.n = 0) AS total, sum(g.cnt) FILTER (g.n = 1) AS word_sum,
        count(*) FILTER (g.n > 1 AND (head.cnt IS NULL OR tail.cnt IS NULL)) AS orphans,
        count(*) FILTER (g.n > 1 AND (g.cnt > head.cnt OR g.cnt > tail.cnt)) AS excess
    FROM summed g
    LEFT JOIN summed head
        ON head.shard_id = g.shard_id AND head.ngram = if(g.n = 3, g.w1 || ' ' || g.w2, g.w1)
    LEFT JOIN summed tail ON tail.shard_id = g.shard_id AND tail.ngram = concat_ws(' ', g.w2, g.w3)
    GROUP BY g.shard_id),
shards AS (
    SELECT shard_id, count(*) AS line_rows,
        count(*) - count(*) FILTER (regexp_full_match(line, '{sql.COUNT_LINE}')) AS malformed
    FROM count_lines GROUP BY shard_id)
SELECT *, malformed + repeated + orphans + excess = 0 AND total = word_sum AS sound
FROM (
    SELECT shards.*, coalesce(COLUMNS('repeated|total|word_sum|orphans|excess'), 0)::BIGINT
    FROM shards LEFT JOIN checks USING (shard_id))"""


def audit_stat_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trigrams whose stored partial statistics would give a wrong or infinite probability."""
    return audit_partial_stats(
        layouts.STATS.parse(Inputs(spark, data_dir).text("stat_lines"))
    )


AUDIT_STAT_HALVES_SQL = f"""
SELECT w1, w2, w3, numerator_lines, denominator_lines,
    CASE WHEN numerator_lines = 0 OR denominator_lines = 0 THEN 'missing_half'
        WHEN numerator_lines > 1 OR denominator_lines > 1 THEN 'repeated_half'
        WHEN 0 IN (n1, n2, n3, c0, c1, c2) THEN 'zero_count'
        WHEN n3 > c2 OR c2 > c1 OR c1 > c0 OR n3 > n2 OR n2 > n1 OR n2 > c1 THEN 'impossible_counts'
    END AS problem
FROM ({sql.STORED_STATS}) JOIN (
    SELECT w1, w2, w3, count(*) FILTER (folder = 'numerators') AS numerator_lines,
        count(*) FILTER (folder = 'denominators') AS denominator_lines
    FROM ({sql.STAT_ROWS}) GROUP BY ALL) USING (w1, w2, w3)
WHERE problem IS NOT NULL"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each context's top suggestion between the stored model and a rebuilt model."""
    inputs = Inputs(spark, data_dir)
    # Lower-probability duplicates of a trigram never rank first, so deduplication is unnecessary.
    stored_model = layouts.MODEL.parse(inputs.text("model_lines"))
    return compare_models(stored_model, score_counts(inputs.corpus_counts()))


COMPARE_MODEL_VERSIONS_SQL = f"""
SELECT w1, w2, old_best, new_best,
    CASE WHEN old_best IS NULL THEN 'added' WHEN new_best IS NULL THEN 'dropped'
        WHEN old_best = new_best THEN 'same' ELSE 'changed' END AS status
FROM (SELECT w1, w2, w3 AS old_best FROM ({sql.STORED_MODEL}) QUALIFY {sql.CANDIDATE_RANK} = 1)
FULL JOIN (SELECT w1, w2, w3 AS new_best FROM ({sql.CORPUS_MODEL}) QUALIFY {sql.CANDIDATE_RANK} = 1)
USING (w1, w2)"""
