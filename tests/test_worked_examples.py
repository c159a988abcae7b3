"""Test plans against hand-computed results, covering ties, nulls, duplicates and thresholds.

The input tables are synthetic. For readability, words are written in uppercase A to Z and mapped
to the Hebrew letters in the same order.
"""

from __future__ import annotations

import math
import string
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from gramloom.plans.catalog import PLANS
from gramloom.sources.scratch import scratch_scope
from tests.support import reference_probability as p
from tests.support import collect_sorted_rows, write_tables

HEBREW = str.maketrans(
    string.ascii_uppercase, "".join(map(chr, range(0x5D0, 0x5D0 + 26)))
)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def corpus(*lines, book=1, first_id=0, at=NOON):
    return [
        (line_id, book, line_id, line, at)
        for line_id, line in enumerate(lines, first_id)
    ]


def make_heldout_rows(*lines, genre="law", first_id=0):
    return [(line_id, genre, line) for line_id, line in enumerate(lines, first_id)]


def books(*genres):
    return [
        (book_id, None, genre, None, None) for book_id, genre in enumerate(genres, 1)
    ]


def files(*lines, name="file"):
    return [(name, line) for line in lines]


def records(*ngram_counts):
    return [
        (0, "file", f"{ngram}\t{year}\t{count}\t1\t1", NOON)
        for ngram, year, count in ngram_counts
    ]


def make_request(request_id, user_id, left_context, prefix=None, word=None):
    return request_id, user_id, NOON, NOON, left_context, prefix, word


def beam_search_phrases():
    # The most likely first word has no continuation. It and B fill the beam, so C is pruned
    # despite tying with B.
    model_lines = ["A A A\t0.5", "A A A\t0.25", "A A D\t1", "A A B\t0.5", "A A C\t0.5"]
    model_lines += ["A B B\t0.25", "B B B\t1", "A C C\t1", "C C C\t1"]
    return {"model_lines": files(*model_lines)}, [
        ("A", "A", 1, "A A A D", 0.125),
        ("A", "A", 2, "A A A A", 0.0625),
        ("A", "A", 3, "A A A B", 0.0625),
        ("A", "B", 1, "B B B B", 0.25),
        ("A", "C", 1, "C C C C", 1.0),
        ("B", "B", 1, "B B B B", 1.0),
        ("C", "C", 1, "C C C C", 1.0),
    ]


def correct_spelling():
    tables = {
        "corpus_lines": corpus(
            "X ABD", "ABE", "ABE", "ABF", "ABF", "AB", "ABCD", "BAC"
        ),
        "heldout_lines": make_heldout_rows("X ABC", "ABC QQQQ", None),
    }
    return tables, [
        (0, 2, "ABC", 5, "ABD"),
        (1, 1, "ABC", 5, "ABE"),
        (1, 2, "QQQQ", 0, None),
    ]


def fill_missing_word():
    tables = {
        "corpus_lines": corpus("A X B", "A Y B", "A Y B", "A Z B", "A Z B"),
        "heldout_lines": make_heldout_rows("A 7 X B C", "A B", None),
    }
    return tables, [(0, 2, "X", "Y", 2), (0, 3, "B", None, 0)]


def kneser_ney_model():
    # C and D each end one of four distinct bigrams; B C ends two distinct trigrams and B D one.
    prob_c = (2 - 0.75 + 1.5 / 4) / 3
    prob_d = (1 - 0.75 + 1.5 / 4) / 3
    return {"corpus_lines": corpus("A B C", "A B C", "A B D", "E B C", None)}, [
        ("A", "B", "C", (1.25 + 1.5 * prob_c) / 3, 0.5),
        ("A", "B", "D", (0.25 + 1.5 * prob_d) / 3, 0.5),
        ("E", "B", "C", 0.25 + 0.75 * prob_c, 0.75),
    ]


def good_turing_counts():
    lines = [
        "\t99",
        "a\t1",
        "a\t1",
        "b\t1",
        "c\t1",
        "d\t1",
        "e\t4",
        "a b\t2",
        "f\t0",
        None,
    ]
    return {"count_lines": files(*lines, name=1)}, [
        (1, 1, 3, 2 / 3, 3 / 9),
        (1, 2, 1, None, 3 / 9),
        (1, 4, 1, None, 3 / 9),
        (2, 2, 1, None, 0.0),
    ]


def deleted_estimation():
    lines = corpus("A B C", "A B C", "A B C", "X Y Z", "Q Q Q Q Q", first_id=-2)
    return {"corpus_lines": lines}, [
        (1, 2, 2, 2 / 7),
        (2, 1, 1, 1 / 3.5),
        (3, 1, 0, 0.0),
    ]


def frequent_long_phrases():
    long_phrase = "N O P Q R S T U V W X Y Z"
    lines = corpus(
        *["A B C D E"] * 5, "B C D E", *["F G H I F G H I"] * 4, *[long_phrase] * 5
    )
    return {"corpus_lines": lines + lines[6:8]}, [
        ("A B C D E", 5, 5),
        ("B C D E", 4, 6),
        (long_phrase[:-2], 12, 5),
        (long_phrase[2:], 12, 5),
    ]


def collocations_by_decade():
    counts_1990s = [
        ("A B", 1990, 10),
        ("A B", 1999, 10),
        ("C D", 1995, 19),
        ("C B", 1995, 1),
    ]
    independent_counts = [
        (f"{first} {second}", 1980, 20) for first in "AC" for second in "BD"
    ]
    tables = {
        "ngram_records": records(
            *counts_1990s, *independent_counts, ("A , B", 2000, 20)
        )
    }
    npmi = math.log(20 * 40 / (20 * 21)) / math.log(2)
    return tables, [(1990, "A", "B", 20, npmi), (2000, "A", "B", 20, 1.0)]


def ngram_timeline():
    rows = [
        ("A B C", 1900, 1),
        ("A B C", 1900, 1),
        ("X Y Z", 1900, 6),
        ("A B", 1900, 50),
    ]
    return {"ngram_records": records(*rows, ("A B C", 1903, 5), ("A B C", 1904, 9))}, [
        ("A B C", 1900, 2, 0.25, 1.25 / 7),
        ("A B C", 1903, 5, 1.0, 2.25 / 7),
        ("A B C", 1904, 9, 1.0, 2 / 7),
        ("X Y Z", 1900, 6, 0.75, 0.75 / 7),
    ]


def keystroke_savings():
    # CBAA ranks last among four tied candidates until two letters are typed.
    model_lines = [f"A B {word}\t0.25" for word in ("CAA", "CAB", "CAC", "CBAA")]
    entries = [(1, 1, "A B", "CAC"), (1, 1, "A B", "CAC"), (2, 1, "A B", "CBAA")]
    entries += [
        (3, 2, "B", "CAA"),
        (4, 2, "A B", ""),
        (5, 3, "A B", None),
        (6, None, "A B", "CAA"),
    ]
    requests = [
        make_request(request_id, user_id, left_context, "Q", word)
        for request_id, user_id, left_context, word in entries
    ]
    tables = {"model_lines": files(*model_lines), "prediction_requests": requests}
    return tables, [(1, 2, 7, 5), (2, 2, 3, 0)]


def prediction_accuracy():
    model_lines = [*(f"A B {word}\t0.25" for word in "CDEF"), "A B F\t0.5"]
    lines = make_heldout_rows("A B F", "A B D", "A B E", "A B Z", "Z Z Z", genre=None)
    tables = {
        "model_lines": files(*model_lines),
        "heldout_lines": lines + make_heldout_rows("A B", first_id=9),
    }
    return tables, [("unknown", 5, 4, 1, 2, (1 + 1 / 3 + 1 / 4) / 5)]


def score_heldout_lines():
    seen_prob = p(1, 1, 1, 4, 1, 1)
    unseen_prob = 0.25 * 2 / 4
    lines = make_heldout_rows("A B C", "Z Z A Z Z A", "A B Z", None)
    return {"corpus_lines": corpus("A B C", "A"), "heldout_lines": lines}, [
        (0, 1, 0, math.log(seen_prob), 1 / seen_prob),
        (1, 2, 2, 2 * math.log(unseen_prob), 8.0),
        (2, 0, 1, None, None),
        (3, 0, 0, None, None),
    ]


def cross_genre_perplexity():
    tables = {
        "books": books("law", "verse", None),
        "corpus_lines": [
            *corpus("A B C"),
            *corpus("C D", book=2),
            *corpus("D D D", book=3),
            *corpus("D D D", book=9),
        ],
        "heldout_lines": make_heldout_rows("A B C", "A A D")
        + make_heldout_rows("A B C", genre=None, first_id=5),
    }
    return tables, [
        ("law", "law", 1, 1 / p(1, 1, 1, 3, 1, 1)),
        ("verse", "law", 2, 8.0),
    ]


def personal_model():
    entries = [
        (1, 1, "C"),
        (1, 1, "C"),
        (2, 1, " C 7"),
        (3, 1, "D"),
        (4, 1, "C D"),
        (5, None, "C"),
    ]
    requests = [
        make_request(request_id, user_id, "X A B", None, word)
        for request_id, user_id, word in entries
    ]
    tables = {
        "model_lines": files("A B C\t0.25", "A B C\t0.5"),
        "prediction_requests": [*requests, make_request(6, 2, "B", None, "C")],
    }
    return tables, [(1, "A", "B", "C", 2, 1 / 3 + 0.25), (1, "A", "B", "D", 1, 1 / 6)]


def backoff_suggestions():
    count_lines = [
        "\t500",
        "A B D\t1",
        "A B C\t1",
        "B E\t3",
        "B EF\t2",
        "B EF\t2",
        "G\t90",
        "C\t80",
    ]
    queries = [("A B", None), ("A B", "E"), ("A B", "G"), (None, ""), ("B", "_")]
    requests = [
        make_request(request_id, None, *fields)
        for request_id, fields in enumerate(queries)
    ]
    return {
        "count_lines": files(*count_lines, name=1),
        "prediction_requests": requests * 2,
    }, [
        (0, "C", 3, 1),
        (1, "EF", 2, 4),
        (2, "G", 1, 90),
        (3, "G", 1, 90),
        (4, None, None, None),
    ]


def audit_count_shards():
    valid_shard = files("\t3", "a\t2", "b\t1", "a b\t1", name=1)
    corrupt_shard = files(
        "a\t1", "a\t1", "a a\t2", "a b\t3", "a a a\t3", "a\t-1", name=2
    )
    return {"count_lines": [*valid_shard, *corrupt_shard, (3, None), (4, "\t1")]}, [
        (1, 4, 0, 0, 3, 3, 0, 0, True),
        (2, 6, 1, 1, 0, 2, 1, 2, False),
        (3, 1, 1, 0, 0, 0, 0, 0, False),
        (4, 1, 0, 0, 1, 0, 0, 0, False),
    ]


def audit_stat_halves():
    numerator_counts = {
        "ok": "2 2.0 2",
        "twice": "1 1 1",
        "zero": "1 1 9",
        "large": "9 3 1",
    }
    denominator_counts = {
        "ok": "2 2 2",
        "twice": "0 1 1",
        "zero": "9 0 1",
        "large": "9 2 1",
    }
    numerators = [
        f"a b {word}\t{counts} 0 0 0" for word, counts in numerator_counts.items()
    ]
    denominators = [
        f"a b {word}\t0 0 0 {counts}" for word, counts in denominator_counts.items()
    ]
    numerators += [
        numerators[1],
        *["a b lone\t1 1 1 0 0 0"] * 2,
        "a b ok\t1.5 1 1 0 0 0",
    ]
    lines = files(*numerators, name="numerators") + files(
        *denominators, name="denominators"
    )
    return {"stat_lines": lines}, [
        ("a", "b", "large", 1, 1, "impossible_counts"),
        ("a", "b", "lone", 2, 0, "missing_half"),
        ("a", "b", "twice", 2, 1, "repeated_half"),
        ("a", "b", "zero", 1, 1, "zero_count"),
    ]


def fit_interpolation_weights():
    # With one usable held-out trigram, the weights after n iterations are proportional to the
    # estimates' nth powers.
    estimates, expected_rows = (1 / 4, 1 / 2, 1), []
    for n in range(1, 21):
        total, next_total = (sum(q**power for q in estimates) for power in (n, n + 1))
        expected_rows.append(
            (n, *(q**n / total for q in estimates), total / next_total)
        )
    return {
        "corpus_lines": corpus("A B C", "B"),
        "heldout_lines": make_heldout_rows("A B C", "A B Z"),
    }, expected_rows


def fit_genre_mixture():
    # Of 300 genres, the first gives A B probability 1, the second gives it 0.5, and only the third
    # contains C D.
    genres = [f"g{i:03}" for i in range(300)]
    texts = ["A B", "A B A", "C D", *["E"] * 297]
    tables = {
        "books": books(*genres, "wordless"),
        "corpus_lines": [
            corpus(text, book=book_id)[0] for book_id, text in enumerate(texts, 1)
        ],
        "heldout_lines": [
            *make_heldout_rows("A B", "A B", "A B", "C D", "Z Z"),
            *make_heldout_rows("Z Z", genre="untried", first_id=5),
            *make_heldout_rows("A B", genre=None, first_id=6),
        ],
    }
    weights = [0.75 / (1 + 0.5**20), 0.75 / (1 + 2**20), 0.25, *[0.0] * 297]
    return tables, [("law", genre, weight) for genre, weight in zip(genres, weights)]


def compare_model_versions():
    old_model = files(
        "A B D\t0.5",
        "A B C\t0.5",
        "E F G\t0.25",
        "E F H\t0.1",
        "E F H\t0.5",
        "X Y Z\t1",
    )
    new_corpus = corpus("A B D", "A B C", "E F G", "K L M")
    return {"model_lines": old_model, "corpus_lines": new_corpus}, [
        ("A", "B", "C", "C", "same"),
        ("E", "F", "H", "G", "changed"),
        ("K", "L", None, "M", "added"),
        ("X", "Y", "Z", None, "dropped"),
    ]


def closed_vocabulary_model():
    # A occurs three times and stays in the vocabulary; B (two occurrences) and C map to <unk>.
    return {"corpus_lines": corpus("A B D", "A C E", "B A")}, [
        ("A", "<unk>", "<unk>", 2, p(5, 2, 2, 8, 5, 2))
    ]


def model_growth_curve():
    lines = [
        *corpus("A B A", at=datetime(2024, 3, 1, 23, 59, tzinfo=UTC)),
        *corpus(None, at=datetime(2024, 3, 2, tzinfo=UTC)),
        *corpus("A B", "A C", at=datetime(2024, 3, 5, tzinfo=UTC)),
    ]
    counts_by_day = {
        1: [(3, 2, 2), (2, 2, 2), (1, 1, 1)],
        2: [(0, 0, 2), (0, 0, 2), (0, 0, 1)],
        5: [(4, 1, 3), (2, 1, 3), (0, 0, 1)],
    }
    expected_rows = [
        (date(2024, 3, day), n, *counts)
        for day in counts_by_day
        for n, counts in enumerate(counts_by_day[day], 1)
    ]
    return {"corpus_lines": lines}, expected_rows


EXAMPLES = {
    name: example() for name, example in list(globals().items()) if name in PLANS
}


def transliterate_to_hebrew(rows):
    return [
        tuple(x.translate(HEBREW) if isinstance(x, str) else x for x in row)
        for row in rows
    ]


def nearly(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the plans concurrently, since small jobs mostly wait, and yield futures by plan name."""

    def run_plan(name, data_dir):
        tables = {
            table: transliterate_to_hebrew(rows)
            for table, rows in EXAMPLES[name][0].items()
        }
        with scratch_scope(session := spark.newSession()):
            return collect_sorted_rows(
                PLANS[name](session, write_tables(data_dir, **tables))
            )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_plan, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_matches_hand_computed_result(results, name):
    expected = sorted(transliterate_to_hebrew(EXAMPLES[name][1]), key=repr)
    assert results[name].result() == [tuple(map(nearly, row)) for row in expected]
