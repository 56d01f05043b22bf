"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

1. Terms are the words and stems that indicate toxic documents in the labelled data. Each has a weight from 0 to 1.
2. A word within a small edit distance of a term counts as a misspelling of it, unless clean documents show that it is
   a benign word, such as "crash" for the term "trash".
3. A context window around each hit scores how far it is direct abuse rather than a quotation or reported speech.
4. A small logistic regression maps the amount and density of abuse to a probability.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    GOLDEN_RATIO,
    distinct,
    rechunk_batches,
    with_text_metrics,
)
from airtally.llm.labelled import fit_logistic, sample_labelled_documents, sigmoid
from airtally.llm.lexicon import SUFFIX_WILDCARD, MAX_TERM_LENGTH, Lexicon
from airtally.llm.words import Words, hash_strings
from airtally.storage.scratch import materialize_with_cleanup

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 20_000
THRESHOLD = 0.5
LETTERS_PER_EDIT = 4
STEM_LENGTHS = range(4, 8)

QUOTE_WINDOW = 16
CUE_WINDOW = 4

_HITS_PER_BATCH = 1 << 14

# Quotation marks, and other punctuation that can lead or trail a word.
_QUOTES = "\"'`«»‹›‘’‚“”„"
_PUNCTUATION = _QUOTES + "!#$%&()*+,-./:;<=>?@[\\]^_{|}~¡¿…–—"
# Punctuation that separates words without whitespace.
_WORD_SEPARATORS = (",", "/", "-", "..", "…", "—")
# Reported-speech and second-person cue words in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = pa.array(
    "called quote quoted said says term word wrote begriff genannt nannte sagte schrieb wort zitat "
    "citation cité écrit mot terme traité cita dijo escribió llamó palabra término".split()
)
_SECOND_PERSON_WORDS = pa.array(
    "you you're your yourself bist dein dich dir toi ton tu vous eres tú usted ustedes".split()
)
# Adjustments to a hit's context score, which starts at 1 and is clipped to [0, 1].
_QUOTED, _REPORTED, _ADDRESSED = -0.85, -0.4, 0.15

# Priors for term weights: 1 in 1,000 words is abusive, and 90% of documents that contain one are toxic.
_TERM_ODDS = 1e-3
_TERM_PRECISION = 0.9
_LEAST_WEIGHT = 0.5
# Smoothing added to every word count, so that a weak hit in a short text does not produce a high density.
_DENSITY_PADDING = 50
# Prior coefficients, in order: intercept, abuse, abuse density, and quoted or reported hits.
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 1.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights for exact and fuzzy matches, plus an allowlist of benign words (`ordinary`) that resemble a term.

    `chance_rate` is the background hit weight per word in clean text, subtracted so that long texts are not penalized.
    """

    terms: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    misspelled_weights: np.ndarray
    ordinary: list[str]
    coefficients: np.ndarray
    chance_rate: float = 0.0


def build_lexicon_model(
    weights: Mapping[str, float], max_edits: int = 1
) -> ToxicityModel:
    """Build an untrained model from lowercase terms and weights. Whole-word terms allow one edit per four letters."""
    terms = sorted(weights, key=lambda term: (-weights[term], term))
    edit_limits = [
        (
            0
            if term.endswith(SUFFIX_WILDCARD)
            else min(len(term) // LETTERS_PER_EDIT, max_edits)
        )
        for term in terms
    ]
    term_weights = np.array([weights[term] for term in terms], float)
    return ToxicityModel(
        terms,
        Lexicon(terms, edit_limits),
        term_weights,
        term_weights,
        [],
        np.array(_PRIOR_COEFFICIENTS),
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    max_edits: int = 1,
) -> ToxicityModel:
    """Train on up to `max_rows` documents with a `toxic` label. Without positive examples, nothing scores as toxic."""
    sample = sample_labelled_documents(documents, labels, "toxic", max_rows)
    word_counts = materialize_with_cleanup(_count_word_occurrences(sample))
    weights, chance_rate = _estimate_term_weights(word_counts, max_terms)
    model = replace(build_lexicon_model(weights, max_edits), chance_rate=chance_rate)
    model = _with_benign_words(model, word_counts, max_terms)

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "features": pa.array(
                list(_extract_features(texts, model)), pa.list_(pa.float64())
            )
        }

    training_data = (
        with_text_metrics(sample, featurize, features="array<double>")
        .select("features", "label")
        .toArrow()
    )
    features = (
        pc.list_flatten(training_data["features"])
        .to_numpy()
        .reshape(-1, len(_PRIOR_COEFFICIENTS))
    )
    return replace(
        model,
        coefficients=fit_logistic(
            features, training_data["label"].to_numpy(), model.coefficients, 1.0
        ),
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that the whole text is toxic. Null and empty texts score as having no hits."""

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "toxicity": sigmoid(_extract_features(texts, model) @ model.coefficients)
        }

    return with_text_metrics(documents, score, toxicity="double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving the input columns."""
    scored = with_toxicity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def _tokenize(texts: pa.Array) -> tuple[Words, pa.DictionaryArray]:
    """Return the raw words and the normalized form of each distinct word (lowercased, outer punctuation stripped)."""
    for separator in _WORD_SEPARATORS:
        texts = pc.replace_substring(texts, separator, " ")
    words = Words.of(texts)
    return (
        words,
        pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION).dictionary_encode(),
    )


def _extract_features(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    words, normalized = _tokenize(texts)
    term_ids, distances = model.lexicon.match(normalized.dictionary)
    weights = np.where(
        distances == 0,
        np.append(model.weights, 0)[term_ids],
        np.append(model.misspelled_weights, 0)[term_ids],
    )
    weights[_is_in(normalized.dictionary, pa.array(model.ordinary, pa.string()))] = 0
    weights = weights[normalized.indices.to_numpy()]

    context_flags = _compute_context_flags(words, normalized)
    all_hits = np.flatnonzero((weights > 0)[words.codes])
    abuse_scores, quoted_scores = np.zeros((2, len(texts)))
    for hits in np.array_split(all_hits, len(all_hits) // _HITS_PER_BATCH + 1):
        doc_indices = np.searchsorted(words.offsets, hits, side="right") - 1
        hit_weights = weights[words.codes[hits]]
        context_scores = _score_hit_context(words, context_flags, hits, doc_indices)
        abuse_scores += np.bincount(
            doc_indices, hit_weights * context_scores, len(texts)
        )
        quoted_scores += np.bincount(
            doc_indices, hit_weights * (1 - context_scores), len(texts)
        )
    abuse_scores = np.maximum(abuse_scores - model.chance_rate * words.counts, 0)
    abuse_density = 100 * abuse_scores / (words.counts + _DENSITY_PADDING)
    return np.column_stack(
        [np.ones(len(texts)), *np.log1p([abuse_scores, abuse_density, quoted_scores])]
    )


def _compute_context_flags(words: Words, normalized: pa.DictionaryArray) -> np.ndarray:
    """Return four flags per distinct word: opening quote, closing quote, reported-speech cue and second-person cue."""
    trimmed = pc.utf8_trim(words.distinct, _PUNCTUATION[len(_QUOTES) :])
    quotes = pa.array(list(_QUOTES))
    boundary_chars = pc.utf8_slice_codeunits(trimmed, 0, 1), pc.utf8_slice_codeunits(
        trimmed, -1
    )
    cues = (
        _is_in(normalized.dictionary, cue_words)[normalized.indices.to_numpy()]
        for cue_words in (_REPORTED_SPEECH_WORDS, _SECOND_PERSON_WORDS)
    )
    return np.stack([*(_is_in(chars, quotes) for chars in boundary_chars), *cues])


def _score_hit_context(
    words: Words, context_flags: np.ndarray, hits: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Score the context of each hit, from 0 (clear quotation) to 1 (direct abuse)."""
    offsets = np.arange(-QUOTE_WINDOW, QUOTE_WINDOW + 1)
    positions = hits[:, None] + offsets
    in_document = (positions >= words.offsets[doc_indices, None]) & (
        positions < words.offsets[doc_indices + 1, None]
    )
    opens_quote, closes_quote, *cues = (
        context_flags[:, words.codes.take(positions, mode="clip")] & in_document
    )
    last_opened = np.where(opens_quote & (offsets <= 0), offsets, -np.inf).max(axis=1)
    last_closed = np.where(closes_quote & (offsets < 0), offsets, -np.inf).max(axis=1)
    is_quoted = (last_opened > last_closed) & (closes_quote & (offsets >= 0)).any(
        axis=1
    )
    is_reported, is_addressed = (
        cue[:, np.abs(offsets) <= CUE_WINDOW].any(axis=1) for cue in cues
    )
    return np.clip(
        1 + _QUOTED * is_quoted + _REPORTED * is_reported + _ADDRESSED * is_addressed,
        0,
        1,
    )


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set=value_set).to_numpy(zero_copy_only=False)


def _count_word_occurrences(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each normalized `word`.

    Duplicates of one toxic document must not turn its rare words into terms, so toxic counts are deduplicated by
    context: the words on either side of the first occurrence in each document.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text"):
            words, normalized = _tokenize(batch["text"])
            word_ids = normalized.indices.to_numpy()[words.codes]
            doc_indices = words.owners()
            vocab_size = len(normalized.dictionary)
            is_toxic = (batch["label"].to_numpy() == 1)[doc_indices]
            clean_counts = np.bincount(
                distinct((doc_indices * vocab_size + word_ids)[~is_toxic]) % vocab_size,
                minlength=vocab_size,
            )
            yield pa.record_batch(
                {
                    "word": normalized.dictionary,
                    "clean": clean_counts,
                    "use": pa.nulls(vocab_size, pa.int64()),
                }
            )

            first_pos = np.flatnonzero(is_toxic)[
                np.unique(
                    (doc_indices * vocab_size + word_ids)[is_toxic], return_index=True
                )[1]
            ]
            hashes = np.pad(hash_strings(normalized.dictionary)[word_ids], 1)
            prev_hash = np.where(
                first_pos > words.offsets[doc_indices[first_pos]], hashes[first_pos], 0
            )
            next_hash = np.where(
                first_pos + 1 < words.offsets[doc_indices[first_pos] + 1],
                hashes[first_pos + 2],
                0,
            )
            context_hash = (prev_hash * GOLDEN_RATIO + next_hash).view(np.int64)
            yield pa.record_batch(
                {
                    "word": normalized.dictionary.take(word_ids[first_pos]),
                    "clean": 0 * first_pos,
                    "use": context_hash,
                }
            )

    occurrences = sample.select("text", "label").mapInArrow(
        extract_occurrences, "word string, clean long, use long"
    )
    valid_df = occurrences.filter(F.length("word").between(1, MAX_TERM_LENGTH))
    return valid_df.groupBy("word").agg(
        F.count_distinct("use").alias("toxic"), F.sum("clean").alias("clean")
    )


def _estimate_term_weights(
    word_counts: DataFrame, max_terms: int
) -> tuple[dict[str, float], float]:
    """Return the most likely abusive words and stems with their probabilities, and their hit rate in clean text."""
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return {}, 0.0
    base_rate = toxic_total / (toxic_total + clean_total)
    precision = max(_TERM_PRECISION, (1 + base_rate) / 2)
    log_likelihood_ratio = F.col("toxic") * math.log(precision / base_rate) + F.col(
        "clean"
    ) * math.log((1 - precision) / (1 - base_rate))
    words = word_counts.withColumn("support", log_likelihood_ratio)

    # Exclude a stem's highest-scoring word from its support, so that a single word cannot produce a stem.
    prefixes = F.array(
        *(
            F.when(F.length("word") >= n, F.substring("word", 1, n))
            for n in STEM_LENGTHS
        )
    )
    stems = (
        words.withColumn("stem", F.explode(F.array_compact(prefixes)))
        .groupBy(F.concat("stem", F.lit(SUFFIX_WILDCARD)).alias("word"))
        .agg(F.sum("toxic"), F.sum("clean"), F.sum("support") - F.max("support"))
    )
    weighted = words.union(stems).withColumn(
        "weight", 1 / (1 + F.exp(-F.col("support")) / _TERM_ODDS)
    )
    sort_order = [-F.round("support", 6), -F.length("word"), "word"]
    candidates = weighted.filter(F.col("weight") >= _LEAST_WEIGHT).orderBy(sort_order)
    terms = list(_drop_nested_stems(candidates.take(max_terms)))
    # A low-confidence term may be benign, in which case it is as frequent in clean texts as it was in toxic ones.
    chance_rate = sum(
        term.weight
        * (
            term.clean / clean_total
            + (1 - term.weight) * term.toxic / (toxic_total + clean_total)
        )
        for term in terms
    )
    return {term.word: term.weight for term in terms}, chance_rate


def _drop_nested_stems(terms: Iterable[Row]) -> Iterator[Row]:
    """Yield terms in order, skipping any stem that is a prefix or an extension of a stem already yielded."""
    selected_stems, selected_prefixes = set(), set()
    for term in terms:
        if term.word.endswith(SUFFIX_WILDCARD):
            stem = term.word.removesuffix(SUFFIX_WILDCARD)
            prefixes = {stem[:length] for length in STEM_LENGTHS}
            if stem in selected_prefixes or selected_stems & prefixes:
                continue
            selected_stems.add(stem)
            selected_prefixes |= prefixes
        yield term


def _with_benign_words(
    model: ToxicityModel, word_counts: DataFrame, max_words: int
) -> ToxicityModel:
    """Add an allowlist of words from clean documents that fuzzy-match a term, and adjust the misspelling weights.

    The more benign matches a term has, the more likely an unseen fuzzy match is also benign, so the lower the weight
    of that term's misspellings.
    """

    def fuzzy_match(words: pa.Array) -> pa.Array:
        term_ids, distances = model.lexicon.match(words)
        return pa.array(term_ids, mask=(term_ids < 0) | (distances == 0))

    matches = word_counts.withColumn(
        "term", F.arrow_udf(fuzzy_match, "long").asNondeterministic()("word")
    ).dropna()
    matches = matches.orderBy(F.desc("clean"), "word").limit(max_words).toArrow()
    term_ids = matches["term"].to_numpy()
    is_benign = matches["clean"].to_numpy() >= matches["toxic"].to_numpy()
    benign_counts, misspelled_counts = (
        np.bincount(term_ids[mask], minlength=len(model.terms))
        for mask in (is_benign, ~is_benign)
    )
    return replace(
        model,
        misspelled_weights=model.weights
        * (misspelled_counts + 2)
        / (misspelled_counts + benign_counts + 2),
        ordinary=matches["word"].filter(is_benign).to_pylist(),
    )
