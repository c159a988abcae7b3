"""Plans that build the knowledge base end to end, run a single stage, or resume a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions.ngrams import TRIGRAM
from gramloom.functions.text import HEBREW
from gramloom.jobs import build, stages
from gramloom.operators.counts import with_ngram_text
from gramloom.plans import sql_parts as sql
from gramloom.plans.inputs import DOCUMENT_RULE, Inputs, output_path
from gramloom.sources import layouts, tsv
from gramloom.sources.corpus import split_document_lines
from gramloom.sources.tsv import LENIENT

_RANKED = "w1 string, w2 string, w3 string, p float, place int"


def build_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the 3-gram dataset's SequenceFiles and rank the predictions."""
    inputs = Inputs(spark, data_dir)
    table_path = output_path(spark, "ranked")
    build.build_knowledge_base(
        spark,
        inputs.as_sequencefiles(),
        output_path(spark, "build"),
        HEBREW,
        inputs.table("stop_words"),
        table=table_path,
    )
    return spark.read.schema(_RANKED).parquet(table_path)


BUILD_KNOWLEDGE_BASE_SQL = sql.ranked_model(
    sql.scored(sql.statistics(sql.RAW_RECORD_COUNTS))
)


def build_knowledge_base_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the knowledge base from text files, retaining only the counts and predictions."""
    inputs = Inputs(spark, data_dir)
    table_path = output_path(spark, "ranked")
    build.build_knowledge_base(
        spark,
        inputs.as_text_files("corpus_lines"),
        output_path(spark, "build"),
        HEBREW,
        inputs.table("stop_words"),
        input_format="text",
        keep_stages=False,
        table=table_path,
    )
    return spark.read.schema(_RANKED).parquet(table_path)


BUILD_KNOWLEDGE_BASE_FROM_TEXT_SQL = sql.ranked_model(sql.CORPUS_MODEL)


def count_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: compute n-gram counts and the total word count, counting each raw record once."""
    inputs = Inputs(spark, data_dir)
    output = output_path(spark, "counts")
    stages.count_ngrams(spark, inputs.as_sequencefiles(), output, inputs.rule)
    return with_ngram_text(tsv.read_ngram_counts(spark, output, LENIENT))


COUNT_NGRAMS_SQL = f"SELECT n, {sql.NGRAM} AS ngram, cnt FROM ({sql.RAW_RECORD_COUNTS})"


def attach_numerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: attach the numerators to each trigram in the stored counts."""
    output = output_path(spark, "numerators")
    stages.attach_numerators(
        spark, Inputs(spark, data_dir).as_text_files("count_lines"), output
    )
    return tsv.read_trigram_stats(spark, output, LENIENT).select(
        *TRIGRAM, *layouts.NUMERATORS
    )


ATTACH_NUMERATORS_SQL = f"""
SELECT w1, w2, w3, n1, n2, n3 FROM ({sql.statistics(sql.STORED_COUNTS)}) WHERE least(n1, n2) > 0"""


def attach_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: attach the denominators to each trigram in the stored counts."""
    output = output_path(spark, "denominators")
    stages.attach_denominators(
        spark, Inputs(spark, data_dir).as_text_files("count_lines"), output
    )
    return tsv.read_trigram_stats(spark, output, LENIENT).select(
        *TRIGRAM, *layouts.DENOMINATORS
    )


ATTACH_DENOMINATORS_SQL = f"""
SELECT w1, w2, w3, c0, c1, c2
FROM ({sql.statistics(sql.STORED_COUNTS)}) WHERE least(c0, c1, c2) > 0"""


def compute_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: compute each trigram's probability from its stored numerators and denominators."""
    stats_path = Inputs(spark, data_dir).as_text_files(
        "stat_lines", folder_per="folder"
    )
    output = output_path(spark, "probabilities")
    stages.compute_probabilities(spark, stats_path, output)
    return tsv.read_scores(spark, output)


COMPUTE_PROBABILITIES_SQL = f"""
SELECT w1, w2, w3, p::FLOAT AS p
FROM ({sql.scored(sql.STORED_STATS)}) WHERE least(c0, c1, c2) > 0"""


def arrange_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: sort the stored model by context and descending probability, with line numbers."""
    output = output_path(spark, "predictions")
    stages.arrange_predictions(
        spark, Inputs(spark, data_dir).as_text_files("model_lines"), output
    )
    return tsv.read_numbered_scores(spark, output)


ARRANGE_PREDICTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY w1, w2, p DESC, w3) AS line_no, * FROM ({sql.MODEL_ROWS})"""


def resume_build_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a build using only the stored counts and rank the predictions."""
    counts_path = Inputs(spark, data_dir).as_text_files("count_lines")
    table_path = output_path(spark, "ranked")
    build.resume_build(
        spark, counts_path, output_path(spark, "build"), table=table_path
    )
    return spark.read.schema(_RANKED).parquet(table_path)


RESUME_BUILD_FROM_COUNTS_SQL = sql.ranked_model(
    sql.scored(
        f"FROM ({sql.statistics(sql.STORED_COUNTS)}) WHERE least(n1, n2, c0, c1, c2) > 0"
    )
)


def build_model_any_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted model table from the documents, using all Unicode letters as the alphabet."""
    lines = split_document_lines(Inputs(spark, data_dir).text("documents"))
    return build.build_model_table(lines, output_path(spark, "model"), DOCUMENT_RULE)


BUILD_MODEL_ANY_ALPHABET_SQL = f"""
SELECT w1, w2, w3, p, {sql.CANDIDATE_RANK} AS place
FROM ({sql.scored(sql.statistics(sql.counts(sql.DOCUMENT_WORDS)))})"""
