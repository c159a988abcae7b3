"""Input loading and output path resolution for plans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.ngrams import TRIGRAM
from gramloom.functions.text import HEBREW, LETTERS
from gramloom.operators.counts import merge_counts, ngram_counts
from gramloom.operators.evaluation import with_genre
from gramloom.operators.model import deduplicate_trigrams
from gramloom.operators.suggestions import prepare_requests
from gramloom.operators.words import WordRule, extract_words
from gramloom.sources import corpus, files, layouts, tables
from gramloom.sources.scratch import scratch_path
from gramloom.sources.sizing import rebalance_scan

# The most common function words in English, Spanish, French and German.
DOCUMENT_STOP_WORDS = tuple(
    "the of and to a in de la el que en y le et les des der die und den".split()
)
DOCUMENT_RULE = WordRule(LETTERS, DOCUMENT_STOP_WORDS)

OUTPUT_SETTING = "spark.gramloom.outputDir"


def output_path(spark: SparkSession, name: str) -> str:
    """Return a path under the `OUTPUT_SETTING` directory, or a scratch path if it is unset."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return files.join(root, name) if root else scratch_path(spark, name)


class Inputs:
    """Loader for the Parquet tables in ``data_dir``; see `gramloom.sources.tables.SCHEMAS`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Load a table by name."""
        return tables.load(self.spark, self.data_dir, name)

    def text(self, name: str) -> DataFrame:
        """Load a table and rebalance it so that tokenizing or parsing its text uses all cores."""
        return rebalance_scan(self.table(name))

    @cached_property
    def rule(self) -> WordRule:
        """The rule that accepts Hebrew words not in the ``stop_words`` table."""
        return WordRule(HEBREW, self.table("stop_words"))

    def corpus_words(self) -> DataFrame:
        """Return ``corpus_lines`` tokenized into filtered words."""
        return extract_words(self.text("corpus_lines"), self.rule)

    def heldout_words(self) -> DataFrame:
        """Return ``heldout_lines`` tokenized into filtered words."""
        return extract_words(self.text("heldout_lines"), self.rule)

    def genre_words(self) -> DataFrame:
        """Return tokenized ``corpus_lines`` from books with a genre, added as ``model_genre``."""
        return extract_words(
            with_genre(self.text("corpus_lines"), self.table("books")), self.rule
        )

    def record_words(self) -> DataFrame:
        """Parse the valid ``ngram_records`` and tokenize their text field into filtered words."""
        return extract_words(
            layouts.RECORDS.parse(self.text("ngram_records")), self.rule, "ngram"
        )

    def corpus_counts(self, orders: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
        """Count the n-grams of the given orders in ``corpus_lines``."""
        return ngram_counts(self.corpus_words(), orders=orders)

    def counts(self) -> DataFrame:
        """Parse the valid ``count_lines`` and sum the counts per n-gram."""
        return merge_counts(layouts.COUNTS.parse(self.text("count_lines")))

    def model(self) -> DataFrame:
        """Parse the valid ``model_lines``, keeping the highest probability for each trigram."""
        return deduplicate_trigrams(
            layouts.MODEL.parse(self.text("model_lines"))
        ).select(*TRIGRAM, "p")

    def requests(self, *columns: str) -> DataFrame:
        """Return deduplicated ``prediction_requests``: ID, context, prefix and ``columns``."""
        prepared = prepare_requests(self.text("prediction_requests"), self.rule)
        # Rows with the same request_id are exact duplicates.
        return prepared.select("request_id", "w1", "w2", "prefix", *columns).distinct()

    def as_text_files(self, name: str, folder_per: str | None = None) -> str:
        """Export a table's lines as text files for use as job input and return the directory."""
        path = scratch_path(self.spark, name)
        corpus.write_text_lines(self.text(name), path, folder_per)
        return path

    def as_sequencefiles(self) -> str:
        """Export ``ngram_records`` as SequenceFiles for job input and return the directory."""
        path = scratch_path(self.spark, "ngram_records")
        corpus.write_sequencefiles(self.table("ngram_records"), path)
        return path
