"""Test keypad decoding against a reference Viterbi search over all candidate pairs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from gramloom.plans import heldout
from tests.odd_tables import START_TIME
from tests.support import (
    query_filtered_words,
    reference_ngram_counts,
    reference_probability,
    write_tables,
)

KEY_START_CODE_POINTS = (0x5D0, 0x5D3, 0x5D6, 0x5D9, 0x5DD, 0x5E1, 0x5E5, 0x5E8)


def to_key_sequence(word: str) -> tuple[int, ...]:
    return tuple(
        sum(ord(letter) >= start for start in KEY_START_CODE_POINTS) for letter in word
    )


@pytest.fixture
def ambiguous_dir(tmp_path):
    """Write a synthetic dataset in which nearly every word has an ambiguous key sequence."""
    rng = random.Random(0)
    words = [*"אבגדהו", "אד", "בה", "גו", "ת"]

    def generate_line(length_limit):
        return " ".join(
            rng.choices(words, range(len(words), 0, -1), k=rng.randrange(length_limit))
        )

    corpus_rows = [(n, 1, n, generate_line(7), START_TIME) for n in range(40)]
    texts = [generate_line(9) for _ in range(40)] + [
        None,
        "x",
        "זז",
        f"א ב זז {generate_line(9)}",
        "א ד " * 2000,
    ]
    heldout_rows = [(n, None, text) for n, text in enumerate(texts)]
    return write_tables(tmp_path, corpus_lines=corpus_rows, heldout_lines=heldout_rows)


@pytest.mark.parametrize(
    ("folder", "either_size"),
    [("small_dir", "as_is"), ("odd_dir", "as_is"), ("ambiguous_dir", "large")],
    indirect=["either_size"],
)
def test_decodes_most_likely_word_sequence(spark, request, either_size, folder):
    data_dir = request.getfixturevalue(folder)
    corpus = query_filtered_words(data_dir)
    counts = sum(
        (reference_ngram_counts(corpus, n) for n in (1, 2, 3)),
        Counter({(): sum(map(len, corpus))}),
    )
    words_by_key_sequence = defaultdict(list)
    for (word,) in reference_ngram_counts(corpus, 1):
        words_by_key_sequence[to_key_sequence(word)].append(word)

    def compute_viterbi_score(lattice):
        scores = {(None, None): 0.0}
        for candidates in lattice:
            prev_scores = scores
            scores = defaultdict(lambda: -math.inf)
            for (u, v), score in prev_scores.items():
                for w in candidates:
                    ngrams = [(w,), (v, w), (u, v, w), (), (v,), (u, v)]
                    p = (
                        1
                        if w == "?"
                        else reference_probability(*(counts[ngram] for ngram in ngrams))
                    )
                    scores[v, w] = max(scores[v, w], score + math.log(p))
        return max(scores.values())

    rows = heldout.decode_keypad_lines(spark, data_dir).collect()
    ids = spark.read.parquet(f"{data_dir}/heldout_lines.parquet").toArrow()[
        "heldout_id"
    ]
    texts = zip(ids.to_pylist(), query_filtered_words(data_dir, "heldout_lines"))
    lines_by_id = {heldout_id: words for heldout_id, words in texts if words}
    assert sorted(row.heldout_id for row in rows) == sorted(lines_by_id)
    for row in rows:
        true_words, decoded_words = lines_by_id[row.heldout_id], row.decoded.split(" ")
        lattice = [
            words_by_key_sequence[to_key_sequence(word)] or ["?"] for word in true_words
        ]
        assert all(
            word in candidates
            for word, candidates in zip(decoded_words, lattice, strict=True)
        )
        assert row.log_p == pytest.approx(compute_viterbi_score(lattice))
        assert row.log_p == pytest.approx(
            compute_viterbi_score([word] for word in decoded_words)
        )
        assert (row.words, row.correct) == (
            len(true_words),
            sum(map(str.__eq__, true_words, decoded_words)),
        )
