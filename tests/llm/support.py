"""Small test corpora and pure-Python reference implementations of the operators.

All text here is synthetic.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import create_map, lit

from gramloom.sources.tables import create_literal_table

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-2, "one"),
    (-2, "one"),
    (-1, "É\u00a0é \x1c\u2028 \U0001f600\0 " + "x" * 300),
    (None, "no id at all"),
    (None, None),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "found",
    "doc",
    "variant",
    "_key",
    "_salt",
    "first",
    "block",
    "a.b",
]


def create_documents_df(spark, rows, schema="doc_id bigint, text string"):
    return create_literal_table(spark, rows, schema)


def add_conflicting_columns(df, *extra_names):
    """Add conflicting columns, each holding its own name, and an unhashable map column."""
    extra_columns = {
        name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit("v"))})


def assert_extra_columns_preserved(rows) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(row["tags"] == {"k": "v"} for row in rows)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def count_rows_by(rows, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def reference_deduplicate_substrings(rows, window: int) -> list[list[str]]:
    def get_ngrams(text):
        words = reference_split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_rank = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_rank[ngram] = min(min_rank[ngram], rank(doc_id))
    results = []
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_rank[ngram] < rank(doc_id)
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        results.append(
            [
                word
                for i, word in enumerate(reference_split_words(text))
                if i not in duplicate_positions
            ]
        )
    return results


def reference_deduplicate_lines(rows, min_documents: int) -> list[list[str]]:
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_frequency = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    doc_frequency[""] = 0
    lines_per_doc = [(text or "").split("\n") for _, text in rows]
    return [
        [line for line in lines if doc_frequency[normalize(line)] < min_documents]
        for lines in lines_per_doc
    ]


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = reference_split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_simhash_groups(rows, max_distance: int = 4) -> list[tuple]:
    """Return the document id, fingerprint and component id of each row."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = reference_connected_components(range(len(rows)), edges)
    component_ids = [
        min((rows[member][0] for member in components[i]), key=rank)
        for i in range(len(rows))
    ]
    return [
        (row[0], fingerprint, component_id)
        for row, fingerprint, component_id in zip(rows, fingerprints, component_ids)
    ]


def capture_return_values(monkeypatch, module, name):
    """Patch a module's function with a spy and return the list that collects its return values."""
    original, results = getattr(module, name), []

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results
