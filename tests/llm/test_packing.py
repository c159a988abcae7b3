"""Tests for sequence packing: hand-computed bin assignments and lossless token round trips."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gramloom.llm import queries, tokens
from gramloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from gramloom.llm.tokens import WordEncoder
from tests.llm import support

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u2028aZΣİé\u0301'.,7\0\U0001f600",
    "'s",
    "<|endoftext|>",
    "Word",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return WordEncoder(tokenizer.to_str())


def reference_token_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def collect_sequences(packed_rows, capacity) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


def test_best_two_fit_swaps_smallest_item_for_better_fitting_pair():
    # Greedy packing alone would need three bins: [5, 4], [4, 3, 2] and [2].
    assert list(best_two_fit([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]


def test_best_two_fit_does_not_pair_item_with_itself():
    assert list(best_two_fit([6, 3, 2], 10)) == [[6, 3], [2]]


def test_best_two_fit_rejects_oversized_item():
    with pytest.raises(ValueError):
        list(best_two_fit([3, 11], 10))


@given(st.lists(st.integers(1, 30)))
def test_best_two_fit_packs_each_item_once_with_no_mergeable_bins(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    loads = sorted(map(sum, bins))
    assert all(load <= 30 for load in loads) and (
        len(loads) < 2 or loads[0] + loads[1] > 30
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, word_encoder, texts):
    ids, bounds = word_encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == expected


@settings(max_examples=300, deadline=None)
@given(
    word=st.text(st.characters(categories=["L"], max_codepoint=0x520)),
    suffix=st.text(".,!'"),
)
def test_word_encoder_matches_tokenizer_on_alphabetic_words(
    tokenizer, word_encoder, word, suffix
):
    ids, _ = word_encoder.encode(pa.array([word + suffix]))
    assert ids.tolist() == tokenizer.encode(word + suffix, add_special_tokens=False).ids


def test_cache_eviction_does_not_change_token_ids(tokenizer, word_encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORD_BYTES", 100)
    for text in [
        " ".join(support.generate_words(seed, 60, 80)) + " " + "x" * 200
        for seed in range(5)
    ]:
        ids, _ = word_encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_handles_added_token_inside_word(tokenizer):
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    extended_tokenizer.add_tokens(["qzx"])
    ids, _ = WordEncoder(extended_tokenizer.to_str()).encode(pa.array(["aqzxb"]))
    assert (
        ids.tolist() == extended_tokenizer.encode("aqzxb", add_special_tokens=False).ids
    )


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError):
        WordEncoder(
            Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str()
        )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_token_exactly_once(spark, name, by_word):
    texts = [" ".join(support.generate_words(n, n * 7 % 23)) for n in range(150)]
    texts += ["a " * 62 + "a", "a " * 64, "long " * 9000]
    rows = [*enumerate(texts), *support.EDGE_CASE_DOCUMENTS]
    docs_df = support.add_conflicting_columns(
        support.create_documents_df(spark, rows), "length", "ids"
    )
    pieces_df = tokenize_and_split(
        docs_df, get_tokenizer_path(name), end_id=0, capacity=64, by_word=by_word
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pieces_at_once=30)
    result = packed_df.collect()
    expected = reference_token_chunks(
        Tokenizer.from_file(get_tokenizer_path(name)), rows, 64
    )
    assert support.count_rows_by(
        result, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    sequences = collect_sequences(result, 64)
    expected_ids = {
        seq_id: b"".join(row.ids for row in pieces)
        for seq_id, pieces in sequences.items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_ids


def test_sequence_layout_is_near_optimal_on_generated_documents(
    spark, medium_dir, tokenizer
):
    rows = support.read_stored_rows(medium_dir, "documents", "doc_id", "text")
    layout = queries.sequence_layout(spark, medium_dir).collect()
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in reference_token_chunks(tokenizer, rows, 2048)
    ]
    assert sorted(tuple(row)[:5] for row in layout) == expected
    min_sequences = math.ceil(sum(row.length for row in layout) / 2048)
    assert len(collect_sequences(layout, 2048)) <= min_sequences + 1
