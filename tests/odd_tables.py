"""A small edge-case dataset covering nulls, duplicates, ties, malformed rows and boundary values.

All text, requests and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tests.support import reference_ngram_counts

START_TIME = datetime(2024, 3, 8, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

WORDS = "אב אבג אבגד גד דה הוז זח חט טי יכל כלם לם מן סע פף צץ קר שת".split()
STOP_WORDS = ["של", "של", "את", "", None, "גד ", "'", "\\", "${x}"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\f ",
    "אב",
    "אב גד",
    "של את של",
    "אב של גד, 12 דה x הוז",
    "\x00אב\x01 \x1fגד \x02 ד\x03ה זח",
    "אב\x0bגד דה\u00a0זח חט\u2028 טי־לם מן סע פף",
    "(אָב) «גְּד» דה! ...זח... 𝒜חט 🙂טי🙂",
    " ".join(["אב"] * 40),
    "אב " + "ת" * 300 + " גד",
]
FOREIGN_WORDS = [
    "Z",
    "a",
    "אב%",
    "אב_",
    "אב\uffee",
    "אב🙂",
    "אב\u00a0",
    '"אב"',
    "אב\u2028",
]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "stop_words": [(word,) for word in STOP_WORDS],
        "books": _build_books(),
        "corpus_lines": _build_corpus_lines(rng),
        "heldout_lines": _build_heldout_lines(rng),
        "ngram_records": _build_ngram_records(rng),
        "count_lines": _build_count_lines(rng),
        "stat_lines": _build_stat_lines(),
        "model_lines": _build_model_lines(rng),
        "prediction_requests": _build_requests(rng),
        "documents": _build_documents(),
    }


def _random_sentence(rng: random.Random, length: int) -> str:
    return " ".join(
        rng.choices(WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=length)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(minutes=rng.randrange(5 * 24 * 60))


def _build_books() -> list[tuple]:
    genres = ["law", "news", "law", None, "poetry", "news", "unread", "aloof"]
    withdrawn_at = {2: START_TIME, 6: START_TIME}
    return [
        (i, None, genre, 1900, withdrawn_at.get(i)) for i, genre in enumerate(genres)
    ]


def _build_corpus_lines(rng: random.Random) -> list[tuple]:
    repeated_phrase = " ".join(WORDS[3:17])
    texts = EDGE_CASE_TEXTS + [
        _random_sentence(rng, rng.randrange(12)) for _ in range(60)
    ]
    texts += [
        f"{_random_sentence(rng, 1)} {repeated_phrase[: 20 + 5 * i]}" for i in range(12)
    ] + ["נדיר אב מאד"]
    rows = [
        (
            line_id,
            rng.choice([0, 0, 1, 2, 3, 4, 5, 99, None]),
            1,
            text,
            _random_timestamp(rng),
        )
        for line_id, text in enumerate(texts, start=-9)
    ]
    day_without_words_row = (
        900,
        77,
        1,
        "123",
        START_TIME + timedelta(days=9) - ONE_MICROSECOND,
    )
    disjoint_vocab_row = (901, 7, 1, "לבד לבדו", START_TIME)
    return [*rows, *rows[5:20], day_without_words_row, disjoint_vocab_row]


def _build_heldout_lines(rng: random.Random) -> list[tuple]:
    oov_texts = [
        "אבא גד אג",
        "א",
        "אב אבגדהוז גדגד אבגדא",
        "דה " + "ת" * 299,
        "זר זר זר",
        "חטטי",
    ]
    texts = EDGE_CASE_TEXTS + oov_texts + [_random_sentence(rng, 8) for _ in range(20)]
    return [
        (i, rng.choice(["law", "news", "unknown", None]), text)
        for i, text in enumerate(texts)
    ]


def _build_ngram_records(rng: random.Random) -> list[tuple]:
    lines = [
        f"{_random_sentence(rng, rng.choice([2, 3, 3, 3, 4]))}\t{rng.randrange(1996, 2004)}\t{count}\t1\t1"
        for count in range(1, 70)
    ]
    lines += [f"{text}\t2000\t30\t2\t1" for text in EDGE_CASE_TEXTS]
    lines += [
        "אב גד\t0007\t999999999999\t1\t1",
        "אב גד דה\t2000\t1000000000000\t1\t1",
        "אב גד דה\t2000\t05\t1\t1",
        "אב גד דה\t200\t5\t1\t1",
        "אב גד\nדה\t2000\t5\t1\t1",
        "אב גד דה\t2000\t5\t1\t1\n",
        "אב גד דה\t2000\t5\t1",
        None,
    ]
    timestamps = [START_TIME + timedelta(days=day) for day in range(3)]
    rows = [
        (rng.randrange(-3, 25), "part-0", line, rng.choice(timestamps))
        for line in lines
    ]
    return rows + rows[:5]


def _build_count_lines(rng: random.Random) -> list[tuple]:
    def build_shard(num_sentences: int) -> list[str]:
        sentences = [_random_sentence(rng, 6).split() for _ in range(num_sentences)]
        counts = [
            item
            for n in (1, 2, 3)
            for item in reference_ngram_counts(sentences, n).items()
        ]
        return [f"\t{6 * num_sentences}"] + [
            f"{' '.join(ngram)}\t{cnt}" for ngram, cnt in counts
        ]

    malformed = [
        None,
        "",
        "אב",
        "אב\t",
        "אב\t0",
        "אב\t07",
        "אב\t-1",
        "אב\t1.0",
        " אב\t1",
        "אב \t1",
    ]
    malformed += [
        "אב  גד\t1",
        "א ב ג ד\t1",
        "אב\t1\t1",
        "אב\t1000000000000",
        "א\x01ב\t1",
        "אב\t٣",
    ]
    inconsistent = [
        "x y z\t999999999999",
        "x y\t1",
        "y z\t1",
        "y\t1",
        "z\t1",
        "x y 🙂\t2",
    ]
    corrupt_shard = (
        rng.sample(build_shard(12), 60) + inconsistent + inconsistent[:2] + malformed
    )
    shards = {-1: build_shard(10), 2**40: corrupt_shard, 3: malformed[:2], 4: ["\t5"]}
    return [(shard_id, line) for shard_id, lines in shards.items() for line in lines]


def _build_stat_lines() -> list[tuple]:
    numerators = [
        "a b c\t4 2 1 0 0 0",
        "a b d\t5.0 20E-1 1 0 0 0",
        "only top half\t1 1 1 0 0 0",
    ]
    numerators += ["t w o\t3 2 1 0 0 0"] * 2 + [
        "z e ro\t1 1 1 0 0 0",
        "too big n3\t9 9 90 0 0 0",
    ]
    numerators += [
        "a b c\t1 1 1.5 0 0 0",
        "a b c\t1E12 1 1 0 0 0",
        "a b c\t1E999 1 1 0 0 0",
        None,
    ]
    numerators += [
        "a b c\t1000000000000 1 1 0 0 0",
        "a b c\t1e1 1 1 0 0 0",
        "a b\t1 1 1 0 0 0",
    ]
    denominators = [
        "a b c\t0 0 0 2.6E9 4 2",
        "a b d\t0 0 0 999999999999 0000000000004 2",
    ]
    denominators += [
        "only low half\t0 0 0 9 3 2",
        "t w o\t0 0 0 9 3 2",
        "z e ro\t0 0 0 9 0 2",
    ]
    denominators += [
        "too big n3\t0 0 0 99 9 2",
        "a b c\t0 0 0 9 3",
        "a b c\t0 0 0 -9 3 2",
    ]
    return [("numerators", x) for x in numerators] + [
        ("denominators", x) for x in denominators
    ]


def _build_model_lines(rng: random.Random) -> list[tuple]:
    probabilities = [
        "0.5",
        "0.25",
        "0.25",
        "2.5E-4",
        "1",
        "0.99999994",
        "1.00000001",
        "1.4E-45",
    ]
    lines = [
        f"{_random_sentence(rng, 3)}\t{rng.choice(probabilities)}" for _ in range(150)
    ]
    lines += [f"אב אב {word}\t0.25" for word in WORDS + FOREIGN_WORDS]
    invalid_values = [
        "NaN",
        "Infinity",
        "0",
        "0.0",
        "1.1",
        "1E-46",
        "1E99",
        "-0.1",
        ".5",
        "0.5f",
        "0,5",
        "",
    ]
    lines += [f"אב אב רע\t{value}" for value in invalid_values] + [
        None,
        "",
        "אב אב\t0.5",
        "אב אב אב 0.5",
    ]
    return [("part-0", line) for line in lines + lines[:10]]


def _build_requests(rng: random.Random) -> list[tuple]:
    day = timedelta(hours=24)
    gap = timedelta(minutes=5)
    timings = [
        (rng.choice([1, 1, 2, 3, 4, None]), _random_timestamp(rng), ONE_MICROSECOND)
        for _ in range(50)
    ]
    timings += [
        (1, START_TIME + step * timedelta(seconds=50), ONE_MICROSECOND)
        for step in range(25)
    ]
    timings += [
        (5, START_TIME + k * gap, delay)
        for k, delay in enumerate([ONE_MICROSECOND, day, 0 * ONE_MICROSECOND])
    ]
    timings += [
        (5, START_TIME + 3 * gap + ONE_MICROSECOND, ONE_MICROSECOND),
        (6, START_TIME, day + ONE_MICROSECOND),
        (6, START_TIME + day, -ONE_MICROSECOND),
    ]
    contexts = EDGE_CASE_TEXTS + ["אב אב"] * 12 + ["דה אב של אבג", "זר זר", "x y"]
    prefixes = [None, "", "", "", "א", "אב", "אבג", "%", "_", "אב%", " א", "תתת"]
    entered_words = (
        WORDS[:6]
        + FOREIGN_WORDS[:6]
        + [None, "", "של", " אב", "אב גד"]
        + ["חדש", "טרי"] * 4
    )
    rows = [
        (
            i,
            user_id,
            typed_at,
            typed_at + delay,
            *map(rng.choice, (contexts, prefixes, entered_words)),
        )
        for i, (user_id, typed_at, delay) in enumerate(timings)
    ]
    return [*rows, *rows[::7], (-1, 1, None, START_TIME, "אב אב", "", "חדש")]


def _build_documents() -> list[tuple]:
    texts = [
        (
            "en",
            "The cat sat on the mat\r\nthe cat sat down, twice\rThe cat sat on\n\nmat",
        ),
        ("en", "The cat sat on the mat"),
        ("EN", "one two three\u2028 four 𝒜𝒜 five"),
        ("fr/ça=1", "où est le café où est la gare"),
        ("007", "eins zwei drei"),
        ("", "no name given"),
        (None, "lost in no language"),
        ("de", "zu kurz"),
        ("de", None),
    ]
    return [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(texts)]
