"""Evaluate models on held-out text and keyboard request logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    least,
    left,
    length,
    lit,
    log,
    map_from_entries,
    map_keys,
    reverse,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from gramloom.functions.ngrams import CONTEXT, TRIGRAM, join_words, word_columns
from gramloom.operators.counts import (
    COUNT_KEY,
    count_order,
    ngram_counts,
    explode_ngrams,
    select_order,
    with_ngram_text,
    trigrams,
    padded_ngrams,
)
from gramloom.operators.model import (
    candidate_sort_order,
    trigram_probability,
    with_candidate_rank,
)
from gramloom.operators.ranking import top_k_per_group
from gramloom.operators.sifting import bloom_prefilter
from gramloom.operators.skew import lookup, lookup_each
from gramloom.operators.statistics import (
    attach_counts,
    attach_counts_by_middle_word,
    attach_total,
    select_counts_as,
)
from gramloom.sources.layouts import STATISTICS
from gramloom.sources.scratch import materialize, materialize_by_order
from gramloom.sources.sizing import fits_broadcast
from gramloom.sources.tables import create_literal_table

# Maximum number of words broadcast from a large vocabulary; enough to cover nearly all tokens.
COMMON_WORDS = 1 << 16


def add_heldout_stats(samples: DataFrame, counts: DataFrame) -> DataFrame:
    """Join all six statistics from ``counts`` onto any trigrams, using 0 for unseen n-grams."""
    counts = materialize_by_order(counts)
    vocab = select_counts_as(counts, "n1")
    if fits_broadcast(vocab):
        joined = attach_counts_by_middle_word(samples, counts)
        joined = attach_counts(joined, counts, ["n1"], how="left")
    else:
        # Only samples ending in a rare word are shuffled and materialized to look up its count.
        top_words = broadcast(
            materialize(vocab.orderBy(desc("n1"), "w3").limit(COMMON_WORDS))
        )
        rare = attach_counts(
            samples.join(top_words, "w3", "anti"), counts, ["n1"], how="left"
        )
        frequent = samples.join(top_words, "w3", "semi")
        combined = frequent.unionByName(materialize(rare), allowMissingColumns=True)
        joined = (
            attach_counts_by_middle_word(
                combined.withColumnRenamed("n1", "_rare"), counts
            )
            .join(top_words, "w3", "left")
            .select(
                *samples.columns,
                "n3",
                "n2",
                "c2",
                "c1",
                coalesce("n1", "_rare").alias("n1"),
            )
        )
    return joined.withColumn("c0", select_counts_as(counts, "c0").scalar()).fillna(
        0, list(STATISTICS)
    )


def score_lines(heldout: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``log_p`` and ``perplexity`` per ``heldout_id`` under the model built on ``counts``.

    A trigram is ``skipped`` if its last word is out of vocabulary, and ``scored`` otherwise.
    """
    stats = add_heldout_stats(
        trigrams(heldout.select("heldout_id", "words")).drop("pos"), counts
    )
    in_vocab = col("n1") > 0
    line_scores = (
        trigram_probability(stats)
        .groupBy("heldout_id")
        .agg(
            count_if(in_vocab).cast("int").alias("scored"),
            count_if(~in_vocab).cast("int").alias("skipped"),
            F.sum(when(in_vocab, log("p"))).alias("log_p"),
        )
    )
    return (
        heldout.select("heldout_id")
        .join(line_scores, "heldout_id", "left")
        .fillna(0, ["scored", "skipped"])
        .withColumn("perplexity", exp(-try_divide("log_p", "scored")))
    )


def with_genre(lines: DataFrame, books: DataFrame) -> DataFrame:
    """Add each book's genre to its lines as ``model_genre``, dropping lines without a genre."""
    book_genres = books.select("book_id", col("genre").alias("model_genre")).dropna()
    return lookup(lines, book_genres, ["book_id"])


def genre_perplexities(heldout: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the perplexity of each ``model_genre``'s model on each genre of held-out text."""
    # Collect each n-gram's per-genre counts into a map, so one lookup serves all genres.
    per_genre = map_from_entries(sort_array(collect_list(struct("model_genre", "cnt"))))
    labelled = counts.dropna(subset="model_genre")
    counts = materialize_by_order(
        labelled.groupBy(*COUNT_KEY).agg(per_genre.alias("cnt"))
    )
    texts = heldout.select(col("genre").alias("text_genre"), "words").dropna(
        subset="text_genre"
    )
    samples = count_order(texts, 3, ["text_genre"])
    joined = attach_counts(samples, counts, ["n3", "n2", "c2", "c1", "n1"], how="left")
    # A model can score a trigram if and only if the last word is in its vocabulary.
    exploded = attach_total(joined, counts).withColumn(
        "model_genre", explode(map_keys("n1"))
    )
    stat_cols = {
        name: coalesce(col(name)[col("model_genre")], lit(0)) for name in STATISTICS
    }
    stats = exploded.withColumns(stat_cols)
    mean_log_p = F.sum(col("cnt") * log("p")) / F.sum("cnt")
    return (
        trigram_probability(stats)
        .groupBy("model_genre", "text_genre")
        .agg(F.sum("cnt").alias("scored"), exp(-mean_log_p).alias("perplexity"))
    )


def backoff_scores(words: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Return one row per word with its ``log_p`` given its history, or null if out of vocabulary.

    ``model`` is a log10 back-off model of n-grams up to ``order``, as returned by `read_arpa`.
    """
    needed = with_ngram_text(
        explode_ngrams(words.select("words"), range(1, order + 1)), order
    )
    model = materialize_by_order(bloom_prefilter(model, needed, "ngram"))
    word_cols = word_columns(order)
    # Reverse the words so each window holds the predicted word, then its history, latest first.
    windows = padded_ngrams(words.withColumn("words", reverse("words")), order)

    def build_ngram_key(start: int, end: int) -> Column:
        span = reversed(word_cols[start : end + 1])
        return when(col(word_cols[end]).isNotNull(), join_words(*span))

    join_keys, tables, log_p = {}, [], col("log_p1")
    for n in range(1, order + 1):
        entries = select_order(model, n)
        join_keys[f"ngram{n}"] = build_ngram_key(0, n - 1)
        tables.append(entries.select("ngram", "log_p").toDF(f"ngram{n}", f"log_p{n}"))
        if n < order:
            join_keys[f"history{n}"] = build_ngram_key(1, n)
            tables.append(
                entries.select("ngram", "log_backoff").toDF(f"history{n}", f"weight{n}")
            )
            log_p = coalesce(f"log_p{n + 1}", coalesce(f"weight{n}", lit(0.0)) + log_p)
    other_cols = words.drop("words").columns
    keyed = windows.withColumns(join_keys).select(*other_cols, "pos", *join_keys)
    joined = lookup_each(
        keyed, [(table, table.columns[:1]) for table in tables], "left"
    )
    return joined.select(*other_cols, log_p.alias("log_p"))


def backoff_perplexities(heldout: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Compute a back-off model's ``perplexity`` over in-vocabulary words, per held-out genre."""
    return (
        backoff_scores(heldout, model, order)
        .groupBy(coalesce("genre", lit("unknown")).alias("genre"))
        .agg(
            count("log_p").alias("scored"),
            count_if(col("log_p").isNull()).alias("skipped"),
            F.pow(lit(10.0), -avg("log_p")).alias("perplexity"),
        )
    )


def coverage(heldout: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count the held-out n-gram occurrences and types seen in the corpus, for ``n`` from 1 to 3."""
    combined = heldout.select("words", lit(1).alias("side")).union(
        corpus.select("words", lit(0))
    )
    weights = {"held": col("side"), "trained": 1 - col("side")}
    in_corpus = col("trained") > 0
    metrics = (
        ngram_counts(combined, weights=weights, orders=[1, 2, 3], needed_for=heldout)
        .where(col("held") > 0)
        .groupBy("n")
        .agg(
            F.sum("held").alias("occurrences"),
            F.sum(when(in_corpus, col("held"))).alias("seen_occurrences"),
            count("*").alias("types"),
            count_if(in_corpus).alias("seen_types"),
        )
    )
    return (
        create_literal_table(heldout.sparkSession, [(1,), (2,), (3,)], "n int")
        .join(metrics, "n", "left")
        .fillna(0)
        .withColumn("hit_rate", try_divide("seen_occurrences", "occurrences"))
    )


def accuracy_by_genre(heldout: DataFrame, model: DataFrame) -> DataFrame:
    """Compute context coverage, top-1 and top-3 hits and mean reciprocal rank per genre."""
    texts = heldout.select(coalesce("genre", lit("unknown")).alias("genre"), "words")
    samples = materialize(count_order(texts, 3, ["genre"]))
    candidates = materialize(
        lookup(model, samples.select(*CONTEXT).distinct(), CONTEXT, "semi")
    )
    contexts = candidates.select(*CONTEXT, lit(True).alias("known")).distinct()
    lookups = [(contexts, CONTEXT), (with_candidate_rank(candidates), TRIGRAM)]
    cnt, rank = col("cnt"), col("place")
    outcomes = {"covered": col("known"), "top1": rank == 1, "top3": rank <= 3}
    return (
        lookup_each(samples, lookups, "left")
        .groupBy("genre")
        .agg(
            F.sum(cnt).alias("trials"),
            *[
                F.sum(when(hit, cnt).otherwise(0)).alias(name)
                for name, hit in outcomes.items()
            ],
            (F.sum(coalesce(cnt / rank, lit(0.0))) / F.sum(cnt)).alias("mrr"),
        )
    )


def compute_keystroke_savings(
    requests: DataFrame, model: DataFrame, k: int = 3
) -> DataFrame:
    """Compute the keystrokes ``saved`` per user by showing ``k`` suggestions for each prefix.

    ``requests`` must already be prepared, with context columns and ``next_word``.
    """
    targets = requests.select(
        "request_id", "user_id", *CONTEXT, col("next_word").alias("w3")
    )
    targets = materialize(targets.dropna(subset=["user_id", "w3"]))
    max_lengths = targets.groupBy(*CONTEXT).agg(F.max(length("w3")).alias("longest"))
    prefix_lengths = sequence(lit(0), least(length("w3"), "longest"))
    prefixes = (
        lookup(model, max_lengths, CONTEXT)
        .select(*model.columns, explode(prefix_lengths).alias("typed"))
        .withColumn("prefix", left("w3", "typed"))
    )
    savings = (
        top_k_per_group(prefixes, [*CONTEXT, "prefix"], candidate_sort_order(), k)
        .groupBy(*TRIGRAM)
        .agg(F.max(length("w3") - col("typed")).alias("saved"))
    )
    return (
        lookup(targets, savings, TRIGRAM, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("requests"),
            F.sum(length("w3")).alias("letters"),
            F.sum(coalesce("saved", lit(0))).alias("saved"),
        )
    )
