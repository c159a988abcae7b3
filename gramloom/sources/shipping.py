"""Distribute this library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

from gramloom.sources import files
from gramloom.sources.scratch import run_scoped_path

_LABEL = "gramloom-source"


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to executors, unless already shipped or submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        _LABEL in name for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{run_scoped_path(spark, _LABEL)}.zip"
    fs, hadoop_path = files.resolve_hadoop_path(spark, zip_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(buffer.getvalue()))
    spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
