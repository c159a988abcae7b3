"""Plans that run individual build steps so their intermediate output can be inspected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.ngrams import TRIGRAM
from gramloom.functions.text import HEBREW
from gramloom.operators import counts, model, statistics, words
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import Inputs, output_path
from gramloom.sources import corpus, layouts, tsv
from gramloom.sources.scratch import materialize_by_order


def read_sequencefile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the n-gram records from SequenceFiles; null values become empty strings."""
    return corpus.read_sequencefile_corpus(
        spark, Inputs(spark, data_dir).as_sequencefiles()
    )


READ_SEQUENCEFILE_CORPUS_SQL = "SELECT coalesce(line, '') AS line FROM ngram_records"


def read_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from text files; null lines become empty strings."""
    return corpus.read_text_corpus(
        spark, Inputs(spark, data_dir).as_text_files("corpus_lines")
    )


READ_TEXT_CORPUS_SQL = "SELECT coalesce(line, '') AS line FROM corpus_lines"


def read_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the count files into typed rows, dropping malformed lines."""
    path = Inputs(spark, data_dir).as_text_files("count_lines")
    return tsv.read_ngram_counts(spark, path, tsv.LENIENT)


READ_NGRAM_COUNTS_SQL = f"SELECT n, w1, w2, w3, cnt FROM ({sql.COUNT_ROWS})"


def read_trigram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statistics files into typed rows, dropping malformed lines."""
    path = Inputs(spark, data_dir).as_text_files("stat_lines")
    return tsv.read_trigram_stats(spark, path, tsv.LENIENT)


READ_TRIGRAM_STATS_SQL = f"SELECT * EXCLUDE (folder) FROM ({sql.STAT_ROWS})"


def read_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model files into typed rows, dropping malformed lines."""
    return tsv.read_model(
        spark, Inputs(spark, data_dir).as_text_files("model_lines"), tsv.LENIENT
    )


READ_MODEL_SQL = sql.MODEL_ROWS


def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus n-gram counts as TSV and read back the raw lines."""
    path = output_path(spark, "counts")
    tsv.write_tsv(ngram_counts(spark, data_dir), path, layouts.COUNTS)
    return corpus.read_text_corpus(spark, path)


WRITE_TSV_SQL = (
    f"SELECT {sql.NGRAM} || chr(9) || cnt AS line FROM ({sql.CORPUS_COUNTS})"
)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each corpus line into an array of unfiltered tokens."""
    return words.tokenize(
        Inputs(spark, data_dir).text("corpus_lines").select("line_id", "line")
    )


TOKENIZE_SQL = f"SELECT line_id, {sql.tokens('line')} AS words FROM corpus_lines"


def filter_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the all-Hebrew tokens of each corpus line, including stop words."""
    return words.filter_alphabet(tokenize(spark, data_dir), HEBREW)


FILTER_ALPHABET_SQL = f"""
SELECT line_id, list_filter(words, lambda w: regexp_full_match(w, '[א-ת]+')) AS words
FROM ({TOKENIZE_SQL})"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each corpus line's tokens, without filtering by alphabet."""
    stop_words = Inputs(spark, data_dir).table("stop_words")
    return words.remove_stopwords(tokenize(spark, data_dir), stop_words)


REMOVE_STOPWORDS_SQL = f"""
SELECT line_id, list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS words
FROM ({TOKENIZE_SQL}), ({sql.STOP_LIST})"""


def unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unigram in the filtered corpus with its line ID and position."""
    return counts.unigrams(
        Inputs(spark, data_dir).corpus_words().select("line_id", "words")
    )


UNIGRAMS_SQL = f"SELECT line_id, pos, w1 FROM ({sql.windows(sql.CORPUS_WORDS)})"


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bigram in the filtered corpus with its line ID and position."""
    return counts.bigrams(
        Inputs(spark, data_dir).corpus_words().select("line_id", "words")
    )


BIGRAMS_SQL = f"""
SELECT line_id, pos, w1, w2 FROM ({sql.windows(sql.CORPUS_WORDS)}) WHERE w2 IS NOT NULL"""


def trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigram in the filtered corpus with its line ID and position."""
    return counts.trigrams(
        Inputs(spark, data_dir).corpus_words().select("line_id", "words")
    )


TRIGRAMS_SQL = (
    f"SELECT line_id, pos, w1, w2, w3 FROM ({sql.trigrams(sql.CORPUS_WORDS)})"
)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the n-gram count table for the corpus."""
    return counts.ngram_counts(Inputs(spark, data_dir).corpus_words())


NGRAM_COUNTS_SQL = f"SELECT n, w1, w2, w3, cnt FROM ({sql.CORPUS_COUNTS})"


def total_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the filtered corpus."""
    return counts.total_tokens(Inputs(spark, data_dir).corpus_words())


TOTAL_TOKENS_SQL = (
    f"SELECT coalesce(sum(len(words)), 0)::BIGINT AS c0 FROM ({sql.CORPUS_WORDS})"
)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored count lines into a single count table."""
    return Inputs(spark, data_dir).counts()


MERGE_COUNTS_SQL = f"SELECT n, w1, w2, w3, cnt FROM ({sql.STORED_COUNTS})"


def select_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored counts to trigram rows."""
    return counts.select_order(Inputs(spark, data_dir).counts(), 3)


SELECT_ORDER_SQL = f"FROM ({MERGE_COUNTS_SQL}) WHERE n = 3"


def _attach_to_stored_trigrams(
    spark: SparkSession,
    data_dir: str,
    attach_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    stored_counts = materialize_by_order(Inputs(spark, data_dir).counts())
    return attach_fn(statistics.select_counts_as(stored_counts, "n3"), stored_counts)


def _build_attach_sql(name: str) -> str:
    return f"""
    SELECT w1, w2, w3, n3, {name} FROM ({sql.statistics(sql.STORED_COUNTS)}) WHERE {name} > 0"""


def attach_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored trigram to the unigram count of its last word."""
    return _attach_to_stored_trigrams(spark, data_dir, statistics.attach_word_count)


ATTACH_WORD_COUNT_SQL = _build_attach_sql("n1")


def attach_suffix_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored trigram to the bigram count of its last two words."""
    return _attach_to_stored_trigrams(spark, data_dir, statistics.attach_suffix_count)


ATTACH_SUFFIX_COUNT_SQL = _build_attach_sql("n2")


def attach_middle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored trigram to the unigram count of its middle word."""
    return _attach_to_stored_trigrams(spark, data_dir, statistics.attach_middle_count)


ATTACH_MIDDLE_COUNT_SQL = _build_attach_sql("c1")


def attach_context_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored trigram to the bigram count of its first two words."""
    return _attach_to_stored_trigrams(spark, data_dir, statistics.attach_context_count)


ATTACH_CONTEXT_COUNT_SQL = _build_attach_sql("c2")


def attach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total token count to each stored trigram."""
    return _attach_to_stored_trigrams(spark, data_dir, statistics.attach_total)


ATTACH_TOTAL_SQL = _build_attach_sql("c0")


def union_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the zero-filled numerator and denominator rows derived from the stored counts."""
    stored_counts = materialize_by_order(Inputs(spark, data_dir).counts())
    return statistics.union_stats(
        statistics.numerators(stored_counts), statistics.denominators(stored_counts)
    )


UNION_STATS_SQL = f"""
WITH stats AS ({sql.statistics(sql.STORED_COUNTS)})
SELECT w1, w2, w3, n1, n2, n3, 0 AS c0, 0 AS c1, 0 AS c2 FROM stats WHERE least(n1, n2) > 0
UNION ALL
SELECT w1, w2, w3, 0, 0, 0, c0, c1, c2 FROM stats WHERE least(c0, c1, c2) > 0"""


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored numerator and denominator rows into six counts per trigram."""
    return statistics.merge_stats(
        layouts.STATS.parse(Inputs(spark, data_dir).text("stat_lines"))
    )


MERGE_STATS_SQL = sql.STORED_STATS


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored trigram's two interpolation weights and three probability terms."""
    return model.explain_probability(merge_stats(spark, data_dir)).drop(
        *layouts.STATISTICS
    )


INTERPOLATION_WEIGHTS_SQL = f"""
SELECT w1, w2, w3, k2, k3, trigram_term, bigram_term, unigram_term
FROM ({sql.scored(sql.STORED_STATS)})"""


def trigram_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute double-precision probabilities for stored trigrams with positive denominators."""
    stats = merge_stats(spark, data_dir).where(model.has_positive_denominators())
    return model.trigram_probability(stats).select(*TRIGRAM, "p")


TRIGRAM_PROBABILITY_SQL = f"""
SELECT w1, w2, w3, p FROM ({sql.scored(sql.STORED_STATS)}) WHERE least(c0, c1, c2) > 0"""


def order_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the deduplicated stored model by context, then by descending probability."""
    return model.order_predictions(Inputs(spark, data_dir).model())


ORDER_PREDICTIONS_SQL = f"FROM ({sql.STORED_MODEL}) ORDER BY w1, w2, p DESC, w3"


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted model directly from the corpus table, without intermediate text files."""
    inputs = Inputs(spark, data_dir)
    return model.build_model(inputs.text("corpus_lines"), inputs.rule)


BUILD_MODEL_SQL = (
    f"SELECT w1, w2, w3, p FROM ({sql.CORPUS_MODEL}) ORDER BY w1, w2, p DESC, w3"
)
