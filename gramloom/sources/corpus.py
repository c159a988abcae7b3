"""Corpus readers and writers for text files, SequenceFiles and document tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, substring

from gramloom.functions import text

PathOrPaths = str | Sequence[str]


def to_path_list(paths: PathOrPaths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def read_text_corpus(spark: SparkSession, paths: PathOrPaths) -> DataFrame:
    """Read UTF-8 text files into a ``line`` column, one row per line."""
    return spark.read.text(to_path_list(paths)).select(col("value").alias("line"))


def read_sequencefile_corpus(spark: SparkSession, paths: PathOrPaths) -> DataFrame:
    """Read SequenceFiles with long keys and text values into a ``line`` column, one row per record.

    Keys are ignored and values are not parsed. The year and frequency fields of an n-gram dataset
    are therefore dropped as non-words during tokenization, and each record is counted once.

    Records are converted to a DataFrame inside the JVM, because ``SparkContext.sequenceFile``
    would pickle each one through a Python worker.
    """
    hadoop_io = spark._jvm.org.apache.hadoop.io
    key_class = hadoop_io.LongWritable().getClass()
    value_class = hadoop_io.Text().getClass()
    records = spark._jsc.sequenceFile(
        ",".join(to_path_list(paths)),
        key_class,
        value_class,
        spark.sparkContext.defaultParallelism,
    )
    values = DataFrame(
        spark._jsparkSession.createDataFrame(records.values(), value_class), spark
    )
    # Hadoop's Text reuses its buffer, so only the first `length` bytes belong to the record.
    return values.select(
        substring("bytes", 1, col("length")).cast("string").alias("line")
    )


def write_sequencefiles(
    records: DataFrame, path: str, key_col: str = "record_key"
) -> None:
    """Write ``key_col`` and ``line`` as SequenceFiles with long keys and text values.

    The format does not support nulls, so a null line is written as an empty string.
    """
    jvm = records.sparkSession._jvm
    spark_pkg = jvm.org.apache.spark
    long_encoder = spark_pkg.sql.Encoders.LONG()
    string_encoder = spark_pkg.sql.Encoders.STRING()
    df = records.select(
        col(key_col).cast("long"), coalesce("line", lit("")).alias("line")
    )
    pair_rdd = getattr(df._jdf, "as")(
        spark_pkg.sql.Encoders.tuple(long_encoder, string_encoder)
    ).rdd()
    # Use the JVM writer, since PySpark's would store small keys as IntWritable.
    spark_pkg.rdd.RDD.rddToSequenceFileRDDFunctions(
        pair_rdd,
        long_encoder.clsTag(),
        string_encoder.clsTag(),
        spark_pkg.WritableFactory.longWritableFactory(),
        spark_pkg.WritableFactory.stringWritableFactory(),
    ).saveAsSequenceFile(path, jvm.scala.Option.empty())


def write_text_lines(
    lines: DataFrame, path: str, partition_col: str | None = None
) -> None:
    """Write ``line`` as UTF-8 text files, optionally partitioned by ``partition_col``.

    The format does not support nulls, so a null line is written as an empty string.
    """
    if partition_col is None:
        lines.select("line").write.text(path)
    else:
        lines.select(partition_col, "line").write.partitionBy(partition_col).text(path)


def split_document_lines(documents: DataFrame) -> DataFrame:
    """Explode each document's ``text`` into one row per ``line``, keeping the other columns."""
    return documents.withColumn("line", explode(text.split_lines(col("text")))).drop(
        "text"
    )


CORPUS_READERS = {"sequencefile": read_sequencefile_corpus, "text": read_text_corpus}
