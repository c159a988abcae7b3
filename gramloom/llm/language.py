"""Language identification using TF-IDF over character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, map_from_arrays, struct, xxhash64

from gramloom.llm.arrays import (
    CHUNK_BYTES,
    iter_chunk_slices,
    casefold_characters,
    run_bounds,
)
from gramloom.llm.logistic import Ftrl, SparseRow, SparseRows, fit_temperature, softmax
from gramloom.llm.rows import text_or_empty
from gramloom.sources.shipping import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LONGEST_NGRAM = 3
_CHARACTERS_AT_ONCE = 1 << 18
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5
_EXAMPLE = "lang string, order bigint, features array<int>, values array<float>"
_MODEL_ROW = (
    "lang string, features array<bigint>, weights array<float>, temperature double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose size depends on its languages and hashed features, not on the corpus.

    ``weights`` has one row per language and one column per feature with a non-zero weight, plus a
    trailing all-zero column for the other features. ``column_of`` maps each feature to its column.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    column_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def from_rows(cls, rows: pa.Table, idf: np.ndarray) -> LanguageModel:
        """Build a model from one row per ``lang`` with its non-zero ``weights`` and ``features``."""
        features, values = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("features", "weights")
        )
        active_features, columns = np.unique(features, return_inverse=True)
        column_of = np.full(_FEATURES, len(active_features), np.int32)
        column_of[active_features] = np.arange(len(active_features))
        weights = np.zeros((len(rows), len(active_features) + 1), np.float32)
        weights[pc.list_parent_indices(rows["features"]).to_numpy(), columns] = values
        temperature = rows["temperature"][0].as_py() if len(rows) else 1.0
        return cls(
            tuple(rows["lang"].to_pylist()), idf, column_of, weights, temperature
        )

    def logits(self, counts: SparseRows) -> np.ndarray:
        """Return calibrated per-language logits for each row of n-gram counts."""
        rows = _tf_idf(counts, self.idf)._replace(
            columns=self.column_of.take(counts.columns)
        )
        return rows.logits(self.weights) / self.temperature

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        counts = _count_char_ngrams(texts)
        probs = softmax(self.logits(counts))
        has_letter = np.diff(counts.bounds) > 0
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 10_000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights are fitted on at most
    ``max_examples`` full texts, sampled evenly across languages by row hash and deduplicated.
    Every fifth example is held out to calibrate the probabilities. The sample is processed in a
    single task, and only the non-zero weights are collected to the driver.

    Raises ``ValueError`` if ``lang`` has more than `MAX_LANGUAGES` distinct values, which bounds
    the size of the broadcast model.
    """
    ship_library(docs.sparkSession)
    columns = "doc_id", text_or_empty().alias("text"), col("lang").cast("string")
    labelled_df = (
        docs.select(*columns).dropna(subset="lang").where(col("text").rlike(r"\p{L}"))
    )
    lang_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it a column of languages?"
        )
    idf = (
        np.log(
            (1 + sum(lang_counts.values()))
            / (1 + _compute_document_frequencies(labelled_df))
        )
        + 1
    )
    idf = idf.astype(np.float32)
    vectorized_df = _sample_examples(labelled_df, lang_counts, max_examples).mapInArrow(
        partial(_vectorize_batches, idf=idf), _EXAMPLE
    )
    examples = vectorized_df.orderBy("order", "lang").limit(max_examples).coalesce(1)
    model_df = examples.mapInArrow(partial(_fit_partition, learner=learner), _MODEL_ROW)
    return LanguageModel.from_rows(model_df.toArrow(), idf)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` alone.

    Null texts and texts without letters get `UNDETERMINED` with a score of 0, as do all texts if
    the model has no languages. Ties resolve to the language that sorts first.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred:string, score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for chunk in _iter_small_chunks(texts):
            languages[chunk], scores[chunk] = broadcast_model.value.predict(
                texts[chunk].to_pylist()
            )
        fields = {"lang_pred": pa.array(languages, pa.string()), "score": scores}
        return pa.record_batch(fields).to_struct_array()

    predicted_df = docs.withColumn("lang_pred", predict(text_or_empty()))
    prediction = col("lang_pred")
    return predicted_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted to be in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    predicted_df = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_target_language = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predicted_df.where(is_target_language & (col("score") >= min_score)).select(
        "row.*"
    )


def _compute_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    partition_counts = labelled_df.select("text").mapInArrow(
        _count_partition_frequencies, "feature bigint, n bigint"
    )
    totals = partition_counts.groupBy("feature").agg(F.sum("n")).toArrow()
    frequencies = np.zeros(_FEATURES)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _sample_examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    examples_per_lang = max_examples / max(1, len(lang_counts))
    fractions = map_from_arrays(
        lit(list(lang_counts)).cast("array<string>"),
        lit([examples_per_lang / count for count in lang_counts.values()]).cast(
            "array<double>"
        ),
    )
    uniform_hash = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled_df = (
        labelled_df.where(uniform_hash <= fractions[col("lang")])
        .select("lang", "text")
        .distinct()
    )
    return sampled_df.withColumn("order", xxhash64("text"))


def _fit_partition(
    batches: Iterable[pa.RecordBatch], learner: Ftrl
) -> Iterator[pa.RecordBatch]:
    examples = defaultdict(list)
    for batch in batches:
        for lang, features, values in zip(
            batch["lang"], batch["features"], batch["values"]
        ):
            examples[lang.as_py()].append(
                (features.values.to_numpy(), values.values.to_numpy())
            )
    if not (languages := sorted(examples)):
        return

    def get_split(holdout: bool) -> tuple[list[SparseRow], np.ndarray]:
        selected = [
            (row, label)
            for label, lang in enumerate(languages)
            for position, row in enumerate(examples[lang], start=1)
            if (position % _CALIBRATION_STRIDE == 0) == holdout
        ]
        return [row for row, _ in selected], np.array([label for _, label in selected])

    weights = learner.fit(*get_split(holdout=False), len(languages), _FEATURES)
    holdout_rows, labels = get_split(holdout=True)
    logits = np.array(
        [weights[:, columns] @ values for columns, values in holdout_rows]
    )
    temperature = fit_temperature(logits.reshape(-1, len(languages)), labels)
    yield pa.record_batch(
        {
            "lang": languages,
            "features": [np.flatnonzero(lang_weights) for lang_weights in weights],
            "weights": [lang_weights[lang_weights != 0] for lang_weights in weights],
            "temperature": [temperature] * len(languages),
        }
    )


def _count_partition_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_FEATURES, np.int64)
    for texts in (
        batch[0][chunk] for batch in batches for chunk in _iter_small_chunks(batch[0])
    ):
        np.add.at(totals, _count_char_ngrams(texts.to_pylist()).columns, 1)
    yield pa.record_batch({"feature": np.flatnonzero(totals), "n": totals[totals > 0]})


def _vectorize_batches(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in _iter_small_chunks(batch["text"])
    ):
        offsets, features, values = _tf_idf(
            _count_char_ngrams(docs["text"].to_pylist()), idf
        )
        yield pa.record_batch(
            {
                "lang": docs["lang"],
                "order": docs["order"],
                "features": pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
        )


def _iter_small_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices small enough that a row index and a feature index pack into 32 bits."""
    return iter_chunk_slices(texts, CHUNK_BYTES // 8)


def _count_char_ngrams(texts: list[str]) -> SparseRows:
    """Count the hashed n-grams of letters and word boundaries in each text."""
    codes, text_starts = casefold_characters(
        [f" {text}" for text in texts], str.isalpha
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(text_starts)
    )
    block_length = _CHARACTERS_AT_ONCE + _LONGEST_NGRAM - 1
    blocks = (
        slice(start, start + block_length)
        for start in range(0, len(codes), _CHARACTERS_AT_ONCE)
    )
    block_counts = [_count_block_ngrams(codes[block], rows[block]) for block in blocks]
    keys, counts = map(np.concatenate, zip(*block_counts))
    if len(block_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    offsets = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    return SparseRows(offsets, (keys & (_FEATURES - 1)).astype(np.intp), counts)


def _count_block_ngrams(
    codes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (row, feature) keys and counts of the n-grams that start in a block."""
    is_letter = codes != 0
    hashes = (codes + _MULTIPLIER) * _MULTIPLIER
    has_letter = is_letter
    keys = []
    for length in range(1, _LONGEST_NGRAM + 1):
        if length > 1:
            hashes = (
                (hashes[:-1] >> 15) ^ hashes[:-1] ^ codes[length - 1 :]
            ) * _MULTIPLIER
            has_letter = has_letter[:-1] | is_letter[length - 1 :]
        start_rows = rows[: len(hashes)]
        is_valid = has_letter & (start_rows == rows[length - 1 :])
        is_valid[_CHARACTERS_AT_ONCE:] = False
        keys.append((start_rows | (hashes >> (32 - _FEATURE_BITS)))[is_valid])
    keys = np.sort(np.concatenate(keys))
    run_offsets = run_bounds(keys)
    return keys.take(run_offsets[:-1]), np.diff(run_offsets)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequency and L2-normalized rows."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf.take(counts.columns)
    norms = np.sqrt(counts.sums(values * values))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))
