"""Command-line interface: ``python -m gramloom <command> ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gramloom.functions import text
from gramloom.functions.ngrams import TRIGRAM
from gramloom.jobs import build, loads, merging, stages
from gramloom.operators.model import deduplicate_trigrams
from gramloom.operators.vocabulary import model_words
from gramloom.operators.words import StopWords, WordRule
from gramloom.plans.catalog import PLANS
from gramloom.plans.inputs import OUTPUT_SETTING
from gramloom.session import get_session
from gramloom.sources import files, layouts, tsv
from gramloom.sources.corpus import CORPUS_READERS
from gramloom.streaming.corpus import CountStream, ModelRefreshStream
from gramloom.streaming.requests import HitRateStream, NewWordStream, TrendingStream
from gramloom.streaming.runner import BATCH_BYTES
from gramloom.streaming.sessions import SessionStream

ALPHABETS = {"hebrew": text.HEBREW, "letters": text.LETTERS, "any": text.ANY_CHARACTER}

BATCH_JOBS = {
    "numerators": stages.attach_numerators,
    "denominators": stages.attach_denominators,
    "probabilities": stages.compute_probabilities,
    "arrange": stages.arrange_predictions,
    "resume": build.resume_build,
    "merge-counts": loads.merge_count_shards,
    "load-counts": loads.load_counts,
    "load-statistics": loads.load_statistics,
    "load-model": loads.load_model,
}


def _deduplicate_trigrams(model: DataFrame) -> DataFrame:
    return deduplicate_trigrams(model).select(*TRIGRAM, "p")


# Command -> (streaming job class, transform for the stored model or None if no model is needed).
STREAM_JOBS = {
    "stream-counts": (CountStream, None),
    "stream-model": (ModelRefreshStream, None),
    "stream-hit-rate": (HitRateStream, _deduplicate_trigrams),
    "stream-trending": (TrendingStream, None),
    "stream-new-words": (NewWordStream, model_words),
    "stream-sessions": (SessionStream, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name}: {_get_doc_summary(plan)}")
        return
    try:
        args.action(get_session(args.master), args)
    except (FileExistsError, tsv.MalformedLineError) as error:
        raise SystemExit(f"gramloom: {error}") from error


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    build.build_knowledge_base(
        spark,
        args.input,
        args.output,
        args.alphabet,
        _load_stop_words(spark, args),
        args.format,
        args.keep_stages,
    )


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    rule = WordRule(args.alphabet, _load_stop_words(spark, args))
    stages.count_ngrams(spark, args.input, args.output, rule, args.format)


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    bad_lines = tsv.BadLinePolicy(args.quarantine, args.strict, args.max_digits)
    BATCH_JOBS[args.command](spark, args.input, args.output, bad_lines)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls, transform = STREAM_JOBS[args.command]
    tables = (
        [transform(tsv.read_model(spark, args.model, tsv.LENIENT))] if transform else []
    )
    rule = WordRule(args.alphabet, _load_stop_words(spark, args))
    stream = job_cls(spark, args.output, rule, *tables)
    stream.start(args.inbox, args.interval, args.batch_bytes).awaitTermination()


def _run_genre_models(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = spark.read.parquet(*args.input)
    stop_words = _load_stop_words(spark, args)
    merging.build_backoff_models(
        lines, args.output, args.group, args.alphabet, stop_words
    )


def _run_merge_models(spark: SparkSession, args: argparse.Namespace) -> None:
    parsed_pairs = (pair.rpartition("=") for pair in args.weights or ())
    weights = {name: float(weight) for name, _, weight in parsed_pairs} or None
    merging.merge_stored_models(spark, args.models, args.output, weights)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    files.require_absent(spark, args.output)
    spark.conf.set(OUTPUT_SETTING, args.output)
    try:
        PLANS[args.plan](spark, args.data).write.parquet(
            files.join(args.output, "result")
        )
    finally:
        spark.conf.unset(OUTPUT_SETTING)


def _load_stop_words(spark: SparkSession, args: argparse.Namespace) -> StopWords:
    return spark.read.text(args.stop_words).toDF("word") if args.stop_words else ()


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("`", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gramloom", description="Next-word models on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, action: Callable, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument("--output", required=True, help="the folder to write")
        subparser.set_defaults(action=action)
        return subparser

    input_opts, corpus_opts, word_opts, bad_line_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_opts.add_argument(
        "--input", nargs="+", required=True, help="files, folders or patterns"
    )
    corpus_opts.add_argument("--format", choices=CORPUS_READERS, default="sequencefile")
    word_opts.add_argument(
        "--alphabet",
        type=lambda name: ALPHABETS.get(name, name),
        default="hebrew",
        help=f"{', '.join(ALPHABETS)}, or a character range such as a-z (default: hebrew)",
    )
    stop_word_opts = word_opts.add_mutually_exclusive_group(required=True)
    stop_word_opts.add_argument(
        "--stop-words", help="a text file with one stop word per line"
    )
    stop_word_opts.add_argument(
        "--no-stop-words", action="store_true", help="keep every word"
    )
    bad_line_opts.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    bad_line_opts.add_argument(
        "--quarantine", help="where malformed lines go otherwise"
    )
    bad_line_opts.add_argument(
        "--max-digits",
        type=int,
        default=layouts.DEFAULT_DIGITS,
        help="the longest delivered count",
    )

    build_cmd = add_command(
        "build", "Run all five stages.", _run_build, input_opts, corpus_opts, word_opts
    )
    build_cmd.add_argument(
        "--keep-stages", action=argparse.BooleanOptionalAction, default=True
    )
    add_command(
        "count",
        _get_doc_summary(stages.count_ngrams),
        _count,
        input_opts,
        corpus_opts,
        word_opts,
    )
    for name, job in BATCH_JOBS.items():
        add_command(
            name, _get_doc_summary(job), _run_batch_job, input_opts, bad_line_opts
        )
    for name, (job, transform) in STREAM_JOBS.items():
        stream_cmd = add_command(name, _get_doc_summary(job), _run_stream, word_opts)
        stream_cmd.add_argument(
            "--inbox", required=True, help="the folder where Parquet files arrive"
        )
        stream_cmd.add_argument(
            "--interval", help="such as '1 minute'; default: stop when caught up"
        )
        stream_cmd.add_argument(
            "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
        )
        if transform:
            stream_cmd.add_argument(
                "--model", required=True, help="a folder of model text files"
            )
    backoff_cmd = add_command(
        "backoff-models",
        _get_doc_summary(merging.build_backoff_models),
        _run_genre_models,
        input_opts,
        word_opts,
    )
    backoff_cmd.add_argument(
        "--group", default="genre", help="the Parquet column beside line"
    )
    merge_cmd = add_command(
        "merge-models", _get_doc_summary(merging.merge_stored_models), _run_merge_models
    )
    merge_cmd.add_argument(
        "--models", required=True, help="the output of backoff-models"
    )
    merge_cmd.add_argument(
        "--weights", nargs="+", metavar="MODEL=WEIGHT", help="default: all equal"
    )
    run_cmd = add_command(
        "run", "Run a plan over a folder of Parquet tables.", _run_plan
    )
    run_cmd.add_argument("plan", choices=PLANS, metavar="plan")
    run_cmd.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    subparsers.add_parser("plans", help="List the plans.")
    return parser
