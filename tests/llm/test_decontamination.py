"""Tests for detecting benchmark items in documents. All items and their edits are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gramloom.llm import queries
from gramloom.llm.arrays import mix64
from gramloom.llm.decontamination import drop_contaminated, find_leaks
from gramloom.llm.leak_index import (
    HammingIndex,
    LeakIndex,
    LeakRule,
    WindowFingerprints,
    weighted_similarity,
)
from tests.llm import support
from tests.llm.support import create_documents_df, generate_words

BENCHMARK_ITEMS = [
    (n, " ".join(generate_words(100 + n, size)))
    for n, size in enumerate([5, 14, 16, 37, 40, 59, 400])
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_documents_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 13)) for n in range(1000)
    ]
    probes = [indexed[n % 40] ^ mask for n, mask in enumerate(flip_masks)]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).near(
        np.array(probes, np.uint64)
    )
    pairs = ((i, j, a ^ b) for i, a in enumerate(probes) for j, b in enumerate(indexed))
    assert set(zip(*matches)) == {
        (i, j) for i, j, diff_bits in pairs if diff_bits.bit_count() <= radius
    }


def test_slack_only_adds_fingerprints_with_a_near_matching_block():
    in_one_block = 0x3FF
    in_all_blocks = 0x0003_0003_0003_0003
    too_far = 0x7FF
    probes = np.array([in_one_block, in_all_blocks, too_far], np.uint64)
    matches, _ = HammingIndex(np.zeros(1, np.uint64), radius=7, slack=3).near(probes)
    assert set(matches) == {0}


@pytest.mark.parametrize("size", [1, 7, 127, 300])
def test_sliding_fingerprints_match_per_window_simhash(size):
    word_hashes = mix64(
        np.random.default_rng(0).integers(3, size=900).astype(np.uint64)
    )
    fingerprints = WindowFingerprints(word_hashes, 2, size).of_size(size, 900)
    assert len(fingerprints) == 901 - size
    for start in range(0, len(fingerprints), 37):
        window = word_hashes[start : start + size]
        shingles = [*window.tolist(), *mix64(3 * window[:-1] + window[1:]).tolist()]
        bit_counts = [sum(value >> bit & 1 for value in shingles) for bit in range(64)]
        assert fingerprints[start] == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles)
        )


def test_similarity_weights_shingles_by_length_and_count():
    assert weighted_similarity(["a", "bcd", "a"], ["a", "bcd", "ef"], 2) == 9 / (
        15 + 17 - 9
    )


def test_finds_item_at_any_offset_in_long_text():
    filler = generate_words(1, 8300)
    index = LeakIndex(BENCHMARK_ITEMS, LeakRule())
    offsets = [0, *range(4050, 4100, 3), 8300]
    texts = [
        " ".join([*filler[:offset], BENCHMARK_ITEMS[4][1], *filler[offset:]])
        for offset in offsets
    ]
    for text in texts:
        ((leak,),) = index.search([text])
        assert (leak.item_id, text[leak.start : leak.end], leak.similarity) == (
            *BENCHMARK_ITEMS[4],
            1,
        )


def test_matches_individual_item_lines_only_when_long_enough():
    lines = [" ".join(generate_words(n, size)) for n, size in enumerate([13, 30, 12])]
    item_text = "\n".join(lines)
    leaks = LeakIndex([(5, item_text)], LeakRule()).search(
        [item_text, f"{lines[0]}\n{lines[2]}", lines[2]]
    )
    assert leaks == [[(5, 0, len(item_text), 1)], [(5, 0, len(lines[0]), 1)], []]


def test_finds_most_items_with_one_word_changed():
    items = [(n, generate_words(n, 30 + n % 30)) for n in range(200)]
    index = LeakIndex([(n, " ".join(words)) for n, words in items], LeakRule())
    edited = [
        [
            *generate_words(-n - 500, 30),
            *words[: n % 30],
            "other",
            *words[n % 30 + 1 :],
            "end",
        ]
        for n, words in items
    ]
    leaks = index.search([" ".join(words) for words in edited])
    assert all(
        leak.item_id == n and leak.similarity < 1
        for n in range(200)
        for leak in leaks[n]
    )
    assert sum(map(len, leaks)) >= 194


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 1500])
def test_find_leaks_flags_only_contaminated_documents(spark, bytes_per_pass):
    item_texts = dict(BENCHMARK_ITEMS)
    midpoint = len(item_texts[5]) // 2
    cases = [
        (1, f"Start. {item_texts[1]} and then {item_texts[6]}", [1, 6]),
        (2, f"“{item_texts[3].upper().replace(' ', ',—')}”", [3]),
        (3, item_texts[0], [0]),
        (3, item_texts[0], [0]),
        (4, " ".join(generate_words(2, 50_000)), []),
        (5, item_texts[5][:midpoint], []),
        (6, item_texts[5][midpoint:], []),
        (7, " ".join(reversed(item_texts[5].split())), []),
        (8, "too short", []),
        (None, f"{item_texts[2]} {item_texts[2]}", [2]),
        *[(*row, []) for row in support.EDGE_CASE_DOCUMENTS],
    ]
    invalid_items = [(20, None), (21, ""), (22, "?!"), (23, "too short")]
    items = create_benchmark_df(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[1], *invalid_items]
    )
    docs = support.add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]), "leaks"
    )
    result = find_leaks(docs, items, bytes_per_pass=bytes_per_pass).collect()
    actual = [
        (row.doc_id, row.text, [leak.item_id for leak in row.leaks]) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    support.assert_extra_columns_preserved(result)


def test_drop_contaminated_preserves_columns(spark):
    docs = support.add_conflicting_columns(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[1][1]), (2, None)]), "leaks"
    )
    assert (
        drop_contaminated(docs, create_benchmark_df(spark)).collect()
        == docs.where("doc_id = 2").collect()
    )
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == 2


def test_contamination_report_flags_generated_leaks(spark, medium_dir):
    items = [
        text.lower()
        for (text,) in support.read_stored_rows(medium_dir, "benchmark", "text")
    ]
    rows = support.read_stored_rows(medium_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in rows if any(item in text.lower() for item in items)
    }
    report = queries.contamination_report(spark, medium_dir).collect()
    assert len(report) == len(rows)
    assert (
        exact_match_ids == {row.doc_id for row in report if row.contaminated} != set()
    )
