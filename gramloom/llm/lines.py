"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Only line hashes are sorted and counted. The lines to keep in each document are encoded as a
compressed bitmap, which is applied to the text in a final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    lit,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gramloom.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    ascii_lower,
    bloom_lookup_join,
    document_key,
    alias_columns,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from gramloom.operators.skew import lookup

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_HASH_COLUMNS = ["high", "low"]
_KEEP_ALL_MASK = -1


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    See `build_keep_bitmaps` for which lines are dropped. Every row is retained, even if all of its
    lines are dropped.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``doc``, ``variant`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are split on LF and compared after trimming whitespace and lowercasing ASCII letters. A
    line that appears in at least ``min_documents`` documents is dropped everywhere; ``keep_first``
    retains its first occurrence in the document with the smallest id. Blank lines are always kept.
    Duplicate lines within a document, and duplicate rows, are counted once.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. ``keep`` stores only the words
    with a cleared bit, each as ``full`` (the number of all-ones words skipped before it) and
    ``bits`` (the word itself).
    """
    lines = materialize_and_clean_shuffle(
        _mark_first_occurrences(materialize_and_clean_shuffle(_hash_lines(docs)))
    )
    common_lines = (
        lines.where("first")
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(count("*").alias("documents"), F.min("doc").alias("earliest"))
        .where(col("documents") >= min_documents)
    )
    dropped_lines = lookup(
        lines, materialize_and_clean_shuffle(common_lines), _LINE_HASH_COLUMNS
    )
    if keep_first:
        dropped_lines = dropped_lines.where(
            ~col("first") | (col("doc") != col("earliest"))
        )
    bitmap_words = dropped_lines.groupBy(
        *DOCUMENT_KEY_COLUMNS, shiftright("position", 6).alias("index")
    ).agg(bitwise_not(bit_or(expr("shiftleft(1L, position % 64)"))).alias("bits"))
    bitmaps = bitmap_words.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("index", "bits"))).alias("words")
    )
    return materialize_and_clean_shuffle(
        bitmaps.select(
            *DOCUMENT_KEY_COLUMNS, _compress_bitmap(col("words")).alias("keep")
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the output of `build_keep_bitmaps` to ``text``, and add ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line and stays null. Texts with lines to drop are shuffled once;
    nearly all others skip the shuffle.
    """
    dropped_count = aggregate(
        "keep",
        lit(0).cast("bigint"),
        lambda acc, word: acc + bit_count(bitwise_not(word.bits)),
    )
    decompressed_df = bitmaps.select(
        *DOCUMENT_KEY_COLUMNS,
        _decompress_bitmap("keep").alias("words"),
        dropped_count.alias("count"),
    )
    bitmap = col("n_dropped")

    def is_line_kept(_: Column, position: Column) -> Column:
        word = coalesce(
            get(bitmap["words"], shiftright(position, 6)), lit(_KEEP_ALL_MASK)
        )
        return bit_get(word, position % 64) == 1

    filtered_text = array_join(F.filter(_split_lines(), is_line_kept), "\n")
    return bloom_lookup_join(
        docs, document_key(), decompressed_df, "n_dropped"
    ).withColumns(
        {
            "text": when(bitmap.isNull(), col("text")).otherwise(filtered_text),
            "n_lines": size(_split_lines()).cast("bigint"),
            "n_dropped": coalesce(bitmap["count"], lit(0)),
        }
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Hash each non-blank line to 128 bits; 64-bit hashes would collide across billions of lines."""
    split_df = docs.select(
        *alias_columns(document_key()), _split_lines().alias("lines")
    )
    lines = split_df.select(
        *DOCUMENT_KEY_COLUMNS, posexplode_outer("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_WHITESPACE))).where(
        col("line") != ""
    )
    normalized = trimmed.withColumn("line", ascii_lower(col("line")))
    hash_cols = [xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS]
    return normalized.select(*hash_cols, *DOCUMENT_KEY_COLUMNS, "position")


def _mark_first_occurrences(lines: DataFrame) -> DataFrame:
    # Include the document in the range key to avoid skew from lines that appear on every page.
    partitioned = lines.repartitionByRange(*_LINE_HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS)
    window = Window.partitionBy(*_LINE_HASH_COLUMNS, *DOCUMENT_KEY_COLUMNS).orderBy(
        "position"
    )
    return partitioned.withColumn("first", row_number().over(window) == 1)


def _compress_bitmap(words: Column) -> Column:
    def encode_word(word: Column, position: Column) -> Column:
        previous_index = coalesce(get(words, position - 1)["index"], lit(-1))
        return struct(
            (word["index"] - previous_index - 1).alias("full"),
            word["bits"].alias("bits"),
        )

    return transform(words, encode_word)


def _decompress_bitmap(bitmap_col: str) -> Column:
    def decode_entry(entry: Column) -> Column:
        skipped_words = array_repeat(lit(_KEEP_ALL_MASK).cast("bigint"), entry["full"])
        return concat(skipped_words, array(entry["bits"]))

    return flatten(transform(bitmap_col, decode_entry))
