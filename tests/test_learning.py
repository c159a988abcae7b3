"""Test learned models for quality on held-out data and for label leakage."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from gramloom.learning import genres, next_word, ranker
from gramloom.learning.classes import mutual_information
from gramloom.operators import similarity
from gramloom.plans import learned, sql_parts
from gramloom.plans.inputs import Inputs
from gramloom.sources.tables import create_literal_table
from tests import odd_tables
from tests.support import (
    query_filtered_words,
    create_model_df,
    reference_ngram_counts,
    query_rows,
    collect_sorted_rows,
    create_words_df,
    write_tables,
)


def get_frequent_words(lines) -> dict[str, int]:
    counts = {
        word: cnt
        for (word,), cnt in reference_ngram_counts(lines, 1).items()
        if cnt >= 5
    }
    return dict(sorted(counts.items(), key=lambda item: (-item[1], item[0])))


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5])
def test_similarity_join_is_exact_with_split_lists_and_tiling(
    spark, monkeypatch, threshold
):
    rng = random.Random(3)
    weights = [1 / rank for rank in range(1, 301)]
    sets = {
        f"w{i:03}": set(rng.choices(range(300), weights, k=4 + i % 30))
        for i in range(150)
    }
    sets |= {f"x{word}": set(sorted(members)[1:]) for word, members in sets.items()}
    expected = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(
            sorted(word for word in sets if len(sets[word]) >= 5), 2
        )
    }
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    monkeypatch.setattr(similarity, "SHORT_LIST", 2)
    words_df = create_words_df(
        spark, *(f"{word} {f}" for word, members in sets.items() for f in members)
    )
    similar_df = similarity.find_similar_by_followers(words_df, threshold)
    assert collect_sorted_rows(similar_df) == [
        (*pair, jaccard) for pair, jaccard in expected.items() if jaccard >= threshold
    ]


def test_candidate_pairs_grow_no_faster_than_similar_pairs(spark, data_root):
    def compute_candidate_ratio(scale):
        words_df = Inputs(spark, str(data_root / scale)).corpus_words()
        candidate_count = similarity.generate_candidate_pairs(
            similarity.build_follower_sets(words_df, 5), 0.3, 5
        ).count()
        return candidate_count / similarity.find_similar_by_followers(words_df).count()

    assert compute_candidate_ratio("sf0.1") <= compute_candidate_ratio("sf0.01")


def test_words_with_same_top_follower_have_higher_cosine_similarity(
    spark, medium_dir, either_size
):
    lines = query_filtered_words(medium_dir)
    rows = learned.learn_word_vectors(spark, medium_dir).collect()
    assert {row.word: row.cnt for row in rows} == get_frequent_words(lines)
    top_followers = {}
    for (word, follower), _ in sorted(
        reference_ngram_counts(lines, 2).items(), key=lambda x: (-x[1], x[0])
    ):
        top_followers.setdefault(word, follower)
    vectors = np.array([row.vector for row in rows])
    vectors -= vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array(
        [top_followers.get(row.word, f"none after {row.word}") for row in rows]
    )
    pairs = np.triu_indices(len(rows), 1)
    cosines = (vectors @ vectors.T)[pairs]
    same_label = (labels[:, None] == labels)[pairs]
    assert cosines[same_label].mean() > cosines[~same_label].mean() + 0.03


def test_word_classes_beat_round_robin_baseline_on_mutual_information(
    spark, medium_dir, either_size
):
    lines = query_filtered_words(medium_dir)
    rows = learned.learn_word_classes(spark, medium_dir).collect()
    assert {row.word: row.cnt for row in rows} == get_frequent_words(lines)

    def score_classes(classes):
        cooccurrence = np.zeros((64, 64))
        for (first, second), cnt in reference_ngram_counts(lines, 2).items():
            if first in classes and second in classes:
                cooccurrence[classes[first], classes[second]] += cnt
        return mutual_information(cooccurrence)

    round_robin_classes = {
        word: rank % 64 for rank, word in enumerate(get_frequent_words(lines))
    }
    assert score_classes(
        {row.word: row.class_id for row in rows}
    ) > 1.3 * score_classes(round_robin_classes)


def test_mutual_information_of_known_tables():
    assert mutual_information(np.eye(4)) == pytest.approx(np.log(4))
    assert mutual_information(np.ones((4, 4))) == pytest.approx(0)


def test_predictor_beats_most_frequent_word_baseline(spark, medium_dir, either_size):
    heldout_trigrams = reference_ngram_counts(
        query_filtered_words(medium_dir, "heldout_lines"), 3
    )
    most_frequent_word = next(
        iter(get_frequent_words(query_filtered_words(medium_dir)))
    )
    rows = learned.learn_next_word_model(spark, medium_dir).collect()
    predictions = {(row.w1, row.w2): row.guess for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        {trigram[:2] for trigram in heldout_trigrams}
    )
    hits = sum(
        cnt
        for trigram, cnt in heldout_trigrams.items()
        if predictions[trigram[:2]] == trigram[2]
    )
    baseline_hits = sum(
        cnt
        for trigram, cnt in heldout_trigrams.items()
        if trigram[2] == most_frequent_word
    )
    assert hits > baseline_hits + 0.03 * heldout_trigrams.total()


def test_predictor_has_one_bounded_row_per_word(spark, small_dir):
    rows = next_word.train_predictor(
        Inputs(spark, small_dir).corpus_counts(), 4
    ).collect()
    assert len(rows) == len(reference_ngram_counts(query_filtered_words(small_dir), 1))
    assert (
        max(len(row[column] or {}) for row in rows for column in ("near", "far")) == 4
    )


def test_word_models_handle_edge_case_text(spark, odd_dir):
    lines = query_filtered_words(odd_dir)
    vectors = learned.learn_word_vectors(spark, odd_dir).collect()
    classes = learned.learn_word_classes(spark, odd_dir).collect()
    assert (
        {r.word: r.cnt for r in vectors}
        == {r.word: r.cnt for r in classes}
        == get_frequent_words(lines)
    )
    for row in vectors:
        assert (
            len(row.vector) == 64 and np.isfinite(row.vector).all() and any(row.vector)
        )
    assert all(0 <= row.class_id < 64 for row in classes)
    for row in learned.learn_next_word_model(spark, odd_dir).collect():
        assert (row.guess,) in reference_ngram_counts(lines, 1) and 0 < row.p <= 1


def get_later_requests(data_dir) -> dict[int, tuple]:
    """Map request ID to (candidates by descending probability, actual next word).

    Only includes requests that have candidates and arrived at or after the training cutoff.
    """
    query = f"""
    SELECT request_id, list(w3 ORDER BY p DESC, w3), any_value(next_word)
    FROM ({sql_parts.REQUESTS}) JOIN ({sql_parts.STORED_MODEL}) USING (w1, w2)
    WHERE starts_with(w3, prefix) AND epoch(arrived_at) >= {learned.RANKER_CUTOFF.timestamp()}
    GROUP BY request_id"""
    return {row[0]: row[1:] for row in query_rows(data_dir, query)}


@pytest.mark.parametrize(
    ("scale", "either_size"),
    [("sf0.01", "large"), ("sf0.1", "as_is")],
    indirect=["either_size"],
)
def test_ranker_matches_or_beats_base_model(spark, data_root, either_size, scale):
    expected = get_later_requests(str(data_root / scale))
    rows = learned.learn_suggestion_ranker(spark, str(data_root / scale)).collect()
    assert sorted(row.request_id for row in rows) == sorted(expected)
    ranker_hits = model_hits = 0
    for row in rows:
        candidates, actual_word = expected[row.request_id]
        assert row.candidates == len(candidates) and row.suggestion in candidates
        ranker_hits += row.suggestion == actual_word
        model_hits += candidates[0] == actual_word
    assert ranker_hits >= model_hits


def test_ranker_learns_to_override_model_from_single_distinct_query(spark):
    # The requests are synthetic test data.
    rows = [
        (index, "a", "b", "", "likely" if index < 2 else "wanted")
        for index in range(30)
    ]
    schema = "request_id bigint, w1 string, w2 string, prefix string, next_word string"
    requests_df = create_literal_table(spark, rows, schema)
    model_df = create_model_df(spark, {"a b likely": 0.6, "a b wanted": 0.1})
    ranked_df = ranker.rank_requests(
        requests_df, model_df, ranker.train_ranker(requests_df, model_df)
    )
    assert {row[1:] for row in ranked_df.collect()} == {(2, "wanted")}


def test_ranker_does_not_leak_labels_after_cutoff(spark, odd_dir, tmp_path):
    tables = odd_tables.build_tables()
    tables["prediction_requests"] = [
        (*row[:-1], "שת") if row[3] >= learned.RANKER_CUTOFF else row
        for row in tables["prediction_requests"]
    ]
    original_rows = collect_sorted_rows(learned.learn_suggestion_ranker(spark, odd_dir))
    relabelled_df = learned.learn_suggestion_ranker(
        spark, write_tables(tmp_path, **tables)
    )
    assert {row[0] for row in original_rows} == set(get_later_requests(odd_dir))
    assert collect_sorted_rows(relabelled_df) == original_rows


def test_genre_classifier_beats_majority_class_baseline(spark, medium_dir, either_size):
    query = f"""
    SELECT book_id, any_value(genre), sum(len(words))::BIGINT AS size
    FROM ({sql_parts.CORPUS_WORDS}) JOIN books USING (book_id) GROUP BY book_id HAVING size > 0"""
    books = {book_id: rest for book_id, *rest in query_rows(medium_dir, query)}
    rows = learned.classify_book_genre(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (b, size) for b, (_, size) in books.items()
    )
    label_counts = Counter(genre for genre, _ in books.values() if genre)
    assert {row.predicted_genre for row in rows} <= set(label_counts)
    correct_count = sum(row.predicted_genre == books[row.book_id][0] for row in rows)
    assert correct_count > max(label_counts.values()) + 0.3 * label_counts.total()


def test_genre_prediction_does_not_leak_own_label(spark):
    words_df = create_words_df(spark, "rare rare law", "law law", "sun moon").toDF(
        "book_id", "words"
    )

    def train_and_predict(*labels):
        books_df = create_literal_table(
            spark, enumerate(labels), "book_id bigint, genre string"
        )
        features_df = genres.build_book_features(words_df, books_df)
        predictions_df = genres.predict_genres(
            features_df, genres.train_genre_model(features_df)
        )
        return [
            row.predicted_genre
            for row in predictions_df.orderBy(col("book_id")).collect()
        ]

    assert {
        train_and_predict(own_label, "law", "poetry")[0]
        for own_label in ("poetry", "unique")
    } == {"law"}
    assert train_and_predict("law", None, None) == [None, "law", "law"]
