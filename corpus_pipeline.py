"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes the session, the previous stage's output and the data directory. All stages
except the last preserve the document columns.

    spark-submit corpus_pipeline.py --data tables/ --output prepared/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from gramloom.llm.decontamination import drop_contaminated
from gramloom.llm.language import fit_language_model, filter_by_language
from gramloom.llm.lines import drop_common_lines
from gramloom.llm.queries import build_sequence_layout, read_table
from gramloom.llm.simhash import drop_near_duplicates
from gramloom.session import get_session
from gramloom.sources import files
from gramloom.sources.scratch import scratch_path, scratch_scope
from gramloom.sources.sizing import rebalance_scan
from gramloom.sources.tables import save_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified.

    The classifier is trained on rows with a ``lang`` label. If there are none, only the letter
    check applies.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, min_score=0.5)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``."""
    # Nest the other columns in a struct so the operator's count columns cannot overwrite them.
    passthrough = struct(*[f"`{name}`" for name in docs.drop("text").columns])
    cleaned = drop_common_lines(
        docs.select("doc_id", "text", passthrough.alias("others")), 10
    )
    rows = cleaned.select("text", "others.*").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return rows.select(*[f"`{name}`" for name in docs.columns])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, checkpointing each stage's output as Parquet.

    Each stage writes to a new directory under ``output``, or to scratch space if it is not set.
    ``resume`` continues an interrupted run over the same tables: completed stages are read back,
    while partial outputs are left in place and rerun into ``<stage>.retry-1``, and so on.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.join(output, name) if output else scratch_path(spark, name)
        if resume:
            path = files.find_usable_attempt_path(spark, path)
        else:
            files.require_absent(spark, path)
        if files.is_complete(spark, path):
            docs = spark.read.parquet(path)
            continue
        with scratch_scope(spark):
            docs = save_table(stage(spark, rebalance_scan(docs), sf_dir), path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    args = parser.parse_args()
    run(get_session(), args.data, args.output, args.resume)


if __name__ == "__main__":
    main()
