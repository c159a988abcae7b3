"""Queries that apply each operator to a full table in a data directory and report on every row.

Rewritten texts, token ids and payloads are reported as digests, so runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    when,
)

from gramloom.llm.decontamination import find_leaks
from gramloom.llm.embeddings import cluster_embeddings
from gramloom.llm.language import fit_language_model, identify_language
from gramloom.llm.lines import drop_common_lines
from gramloom.llm.packing import tokenize_and_split, pack_pieces
from gramloom.llm.rows import text_or_empty
from gramloom.llm.simhash import cluster_by_simhash
from gramloom.llm.substrings import remove_repeated_passages
from gramloom.llm.urls import RULE_SCHEMA, apply_url_rules
from gramloom.llm.warc import read_warc, write_warc
from gramloom.sources import files
from gramloom.sources.scratch import scratch_path
from gramloom.sources.sizing import rebalance_scan
from gramloom.sources.tables import create_literal_table

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating 50-word passages of earlier ones."""
    docs = _read_documents(spark, data_dir)
    deduplicated = remove_repeated_passages(docs, window=50, keep_layout=False)
    return deduplicated.select("doc_id", "n_words", "n_removed", _kept_text_digest())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT rowid_, page_id, regexp_extract(url, '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(url, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT row_number() OVER () AS rowid_, page_id, coalesce(url, '') AS url FROM pages)
), rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY rowid_ ORDER BY length(r.host || r.path) DESC) = 1
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_dir = scratch_path(spark, "archive")
    write_warc(
        rebalance_scan(read_table(spark, data_dir, "pages")),
        archive_dir,
        min_revisit_bytes=0,
    )
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    header_bytes = col("http_headers")["content-length"].cast("bigint")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        when(is_revisit, header_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the closest match."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    max_similarity = array_max(col("leaks")["similarity"])
    best_match = get(
        "leaks", array_position(col("leaks")["similarity"], max_similarity) - 1
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(_read_documents(spark, data_dir))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute `sequence_layout` for the given documents.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its cluster at Hamming distance 4."""
    clusters = cluster_by_simhash(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document for appearing in at least ten documents."""
    cleaned = drop_common_lines(_read_documents(spark, data_dir), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _kept_text_digest())


COMMON_LINE_REPORT_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` third."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return rebalance_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_cols
    )


def _kept_text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("kept_sha256")
