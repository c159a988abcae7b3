"""Test helpers for building inputs and computing expected results without Spark."""

from __future__ import annotations

import io
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gramloom.operators.skew import HOT_KEY_SETTING
from gramloom.plans import sql_parts
from gramloom.sources.scratch import scratch_path, scratch_scope
from gramloom.sources.sizing import SMALL_TABLE_SETTING
from gramloom.sources.tables import SCHEMAS, create_literal_table

# Force large-table query plans: disable small-table optimizations and broadcast joins, and
# treat any key with five or more rows as a hot key.
LARGE_TABLE_CONF = {
    SMALL_TABLE_SETTING: "0",
    HOT_KEY_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TRIM_CHARS = "".join(map(chr, range(0x21)))


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stored_tables(spark):
    """Record the per-file row counts of each intermediate table written inside the block.

    The yielded list is only populated when the block exits.
    """
    row_counts = []
    with scratch_scope(spark):
        yield row_counts
        for table_dir in Path(
            urlparse(scratch_path(spark, "none")).path
        ).parent.iterdir():
            row_counts.append(
                [
                    pq.read_metadata(file).num_rows
                    for file in table_dir.rglob("*.parquet")
                ]
            )


def measure_shuffle_rows(df) -> list[float]:
    """Execute a DataFrame and return each shuffle's row count, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return list(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()),
        )
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every table in SCHEMAS to ``folder`` as Parquet; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
        )
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_lines_df(spark, *lines):
    return create_literal_table(spark, enumerate(lines), "line_id bigint, line string")


def create_words_df(spark, *lines):
    rows = [(index, line.split()) for index, line in enumerate(lines)]
    return create_literal_table(spark, rows, "line_id bigint, words array<string>")


def create_model_df(spark, probabilities):
    rows = [(*trigram.split(), p) for trigram, p in probabilities.items()]
    return create_literal_table(spark, rows, "w1 string, w2 string, w3 string, p float")


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_part_files(folder) -> list[Path]:
    return sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))


def read_folder_lines(folder) -> list[str]:
    """Read the lines of all part files in ``folder``, in filename order."""
    return "".join(
        path.read_text(encoding="utf-8") for path in list_part_files(folder)
    ).split("\n")[:-1]


def snapshot_folder(folder) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and contents of every file under ``folder``."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in paths}


def reference_tokenize(text: str | None) -> list[str]:
    tokens = (token.strip(_TRIM_CHARS) for token in re.split("[ \t\n\r\f]", text or ""))
    return [token for token in tokens if token]


def reference_ngram_counts(lines, n: int) -> Counter:
    """Count the n-grams in tokenized lines, keyed by word tuple."""
    return Counter(
        tuple(words[i : i + n]) for words in lines for i in range(len(words) - n + 1)
    )


def reference_probability(
    n1: int, n2: int, n3: int, c0: int, c1: int, c2: int
) -> float:
    k2, k3 = ((math.log(n + 1) + 1) / (math.log(n + 1) + 2) for n in (n2, n3))
    return k3 * (c2 and n3 / c2) + (1 - k3) * (
        k2 * (c1 and n2 / c1) + (1 - k2) * n1 / c0
    )


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[tuple]:
    return _rows(run_duckdb_query(data_dir, query))


def query_filtered_words(data_dir: str, table: str = "corpus_lines") -> list[list[str]]:
    return run_duckdb_query(data_dir, sql_parts.words(f"FROM {table}"))[
        "words"
    ].to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def _rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]

    def sort_key(row: tuple):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)
