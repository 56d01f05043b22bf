"""Quality filtering with two heuristic rules and a calibrated logistic regression on hashed n-grams.

Features are the relative frequencies of words, word bigrams, character n-grams and character-class n-grams, hashed
into a fixed-size table. The labelled sample is partitioned into shards of bounded byte size. Each shard is trained
with cross-validation, the weights are averaged over all folds and shards, and the out-of-fold margins are used for
Platt scaling (Platt, 1999).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    GOLDEN_RATIO,
    to_code_points,
    distinct,
    get_list_offsets,
    segment_sums,
    top_bits,
    rolling_hashes,
    with_text_metrics,
)
from airtally.llm.labelled import fit_logistic, sample_labelled_documents, sigmoid
from airtally.llm.words import Words
from airtally.storage.scratch import materialize_with_cleanup

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
THRESHOLD = 0.5

MAX_TRAINING_ROWS = 10_000
HASH_BITS = 18
CHARACTER_ORDER = 3
SHARD_BYTES = 1 << 22

_NUM_FOLDS = 4
_NUM_EPOCHS = 6
_LEARNING_RATE = 20.0
# Initial AdaGrad accumulator. It keeps early updates to rare features small, so no other regularization is needed.
_INITIAL_CURVATURE = 0.1

# Character classes, encoded above the Unicode range: lowercase or non-ASCII, uppercase, digit, whitespace, or other.
_CHARACTER_CLASS_PREDICATES = (
    lambda c: c.islower() or not c.isascii(),
    str.isupper,
    str.isdigit,
    str.isspace,
    bool,
)
_CHARACTER_CLASSES = np.array(
    [
        2**21
        + [predicate(chr(n)) for predicate in _CHARACTER_CLASS_PREDICATES].index(True)
        for n in range(129)
    ],
    np.uint32,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights, plus the Platt scaling intercept and slope that convert a margin to log-odds."""

    weights: np.ndarray
    intercept: float
    slope: float


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train on up to `max_rows` documents with a `quality` label. If there are none, every text scores 0.5."""
    sample = sample_labelled_documents(documents, labels, "quality", max_rows)
    num_shards = math.ceil(
        (sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    # Hash the text prefix so that most duplicates land in the same fold, limiting cross-validation leakage.
    bucket = F.pmod(F.xxhash64(F.substring("text", 1, 200)), num_shards * _NUM_FOLDS)
    partitioned = sample.withColumns(
        {"shard": bucket % num_shards, "fold": F.floor(bucket / num_shards)}
    ).repartition(num_shards, "shard")
    result_schema = "weights array<double>, margins array<double>, labels array<int>"
    cv_results = materialize_with_cleanup(
        partitioned.groupBy("shard").applyInArrow(_cross_validate, result_schema)
    )

    nonzero_weights = cv_results.select(
        F.posexplode("weights").alias("feature", "weight")
    ).filter(F.col("weight") != 0)
    mean_weights = (
        nonzero_weights.groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()

    margins, y_true = (
        pc.list_flatten(column).to_numpy()
        for column in cv_results.select("margins", "labels").toArrow()
    )
    targets = np.where(
        y_true == 1,
        (y_true.sum() + 1) / (y_true.sum() + 2),
        1 / (len(y_true) - y_true.sum() + 2),
    )
    intercept, slope = fit_logistic(
        np.column_stack([np.ones(len(y_true)), margins]), targets, np.array([0, 1]), 0.1
    )
    return QualityModel(weights, intercept, slope)


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add full-text statistics, `quality` (the probability that the text is good), `base_failed` and `kept`.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by an 8-word window that occurs at least twice in the text.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or over 30% of its words
    are repeated. It is kept if it passes both and its quality is at least `threshold`. Rows are scored independently.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    intercept, slope = model.intercept, model.slope

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        hashes = words.hashes()
        margins = sum(
            segment_sums(broadcast_weights.value.take(features), offsets, np.float64)
            / np.maximum(np.diff(offsets), 1)
            for features, offsets in _extract_ngram_features(texts, words, hashes)
        )
        return {
            **_compute_statistics(texts, words, hashes),
            "quality": sigmoid(intercept + slope * margins),
        }

    scored = with_text_metrics(
        documents,
        compute_metrics,
        **dict.fromkeys(STATISTIC_COLUMNS, "long"),
        quality="double",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("quality") >= threshold),
        }
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that `with_quality` marks as `kept`, with their original columns."""
    scored = with_quality(
        documents.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter("kept").select("row.*")


def _compute_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    symbol_counts = pc.count_substring_regex(words.distinct, f"[{SYMBOLS}]").to_numpy()
    totals = (
        segment_sums(per_word[words.codes], words.offsets)
        for per_word in (word_lengths, symbol_counts)
    )
    return dict(
        zip(
            STATISTIC_COLUMNS,
            (
                words.counts,
                *totals,
                _count_duplicate_lines(texts),
                _count_repeated_words(words, hashes),
            ),
        )
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    num_distinct_lines = len(lines.dictionary)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(get_list_offsets(lines_per_text))
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    text_line_keys = (text_indices * num_distinct_lines + codes)[has_word[codes]]
    return np.bincount(
        text_line_keys // num_distinct_lines, minlength=len(texts)
    ) - np.bincount(
        distinct(text_line_keys) // num_distinct_lines, minlength=len(texts)
    )


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    text_indices = words.owners()
    window_starts = np.flatnonzero(
        text_indices[REPEAT_WINDOW - 1 :] == text_indices[: 1 - REPEAT_WINDOW]
    )
    window_hashes = rolling_hashes(hashes, REPEAT_WINDOW)[window_starts] + text_indices[
        window_starts
    ].view(np.uint64)
    codes = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = window_starts[np.bincount(codes)[codes] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)


def _extract_ngram_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index of the n-gram ending at each position, and the text offsets."""
    yield top_bits(hashes, HASH_BITS), words.offsets
    # Hash bigrams by the difference of their word hashes, so all immediate word repetitions share one feature.
    yield top_bits(
        hashes - _lag_within_text(hashes, words.offsets), HASH_BITS
    ), words.offsets

    code_points, offsets = to_code_points(texts)
    for characters in (code_points, _CHARACTER_CLASSES.take(code_points, mode="clip")):
        ngram_hashes = characters.astype(np.uint64)
        for _ in range(CHARACTER_ORDER - 1):
            ngram_hashes = _lag_within_text(ngram_hashes, offsets)
            ngram_hashes *= GOLDEN_RATIO
            ngram_hashes += characters
        yield top_bits(ngram_hashes, HASH_BITS), offsets


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag `values` by one position within each text, filling the first position with 0."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]


def _extract_sparse_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature vector of a single text as indices and values."""
    words = Words.of(text)
    feature_groups = [
        features for features, _ in _extract_ngram_features(text, words, words.hashes())
    ]
    features, inverse_indices = np.unique(
        np.concatenate(feature_groups), return_inverse=True
    )
    occurrence_weights = np.concatenate(
        [np.full(len(group), 1 / max(len(group), 1)) for group in feature_groups]
    )
    return features.astype(np.int32), np.bincount(
        inverse_indices, occurrence_weights
    ).astype(np.float32)


def _cross_validate(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("doc_id").combine_chunks()
    feature_vectors = [
        _extract_sparse_features(shard["text"].chunk(0)[i : i + 1])
        for i in range(len(shard))
    ]
    labels = shard["label"].to_numpy()
    folds = shard["fold"].to_numpy()
    mean_weights = np.zeros(1 << HASH_BITS)
    margins = np.zeros(len(feature_vectors))
    for fold in range(_NUM_FOLDS):
        weights = _descend(feature_vectors, labels, np.flatnonzero(folds != fold))
        mean_weights += weights / _NUM_FOLDS
        for i in np.flatnonzero(folds == fold):
            margins[i] = weights[feature_vectors[i][0]] @ feature_vectors[i][1]
    return pa.table(
        {"weights": [mean_weights], "margins": [margins], "labels": [labels]}
    )


def _descend(
    feature_vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    train_indices: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights on the rows in `train_indices`, using SGD with per-feature step sizes (AdaGrad)."""
    weights = np.zeros(1 << HASH_BITS)
    accumulator = np.full(1 << HASH_BITS, _INITIAL_CURVATURE)
    rng = np.random.default_rng(0)
    for _ in range(_NUM_EPOCHS):
        for i in rng.permutation(train_indices):
            features, values = feature_vectors[i]
            active_weights = weights.take(features)
            gradient = (sigmoid(active_weights @ values) - labels[i]) * values
            accumulator[features] = squared_gradient_sum = (
                accumulator.take(features) + gradient**2
            )
            weights[features] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                squared_gradient_sum
            )
    return weights
