import math
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from airtally.llm import language_model, queries
from airtally.llm.language_model import ModelConfig
from airtally.llm.maxent import MaxEnt
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words_of,
    prose,
    stored_rows,
    with_extra_columns,
)

SMALL_MODEL_CONFIG = ModelConfig(
    width=8, shortlist=40, hash_bits=14, steps=3, frequent_words=30
)


def compute_unigram_scores(train_texts, eval_docs):
    counts = Counter(
        token for text in train_texts for token in [*lower_words_of(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in eval_docs:
        freqs = [counts[token] for token in [*lower_words_of(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((count + 1) / smoothed_total) for count in freqs
        )


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.random(16) + 0.1, 4, ((1,), (1, 2), (3,)), 6)
    return replace(
        model, weights=rng.normal(size=model.weights.shape).astype(np.float32)
    )


def test_job_computes_exact_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, small_dir
):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(small_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    rows = queries.language_model_scores(spark, small_dir).collect()
    expected = compute_unigram_scores(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], texts.items()
    )
    assert_same_rows(
        ((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows),
        expected,
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.25 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_next_symbol_probabilities_sum_to_one(random_model):
    texts = np.array([[3, 9, 1, symbol] for symbol in range(16)])
    log_probs = random_model.log_probabilities(texts.ravel(), np.arange(0, 65, 4))
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[::4]) == 0


def test_gradient_from_counts_matches_finite_difference(random_model):
    batch = np.random.default_rng(1).integers(16, size=60), np.array([0, 25, 60])
    counts = random_model.empty_counts()
    random_model.add_counts(*batch, counts)
    perturbation = (
        np.random.default_rng(2).normal(size=counts[0].shape).astype(np.float32) / 200
    )
    plus_model, minus_model = (
        replace(random_model, weights=random_model.weights + sign * perturbation)
        for sign in (1, -1)
    )
    central_difference = (
        plus_model.log_probabilities(*batch).sum()
        - minus_model.log_probabilities(*batch).sum()
    ) / 2
    assert ((counts[0] - counts[1]) * perturbation).sum() == pytest.approx(
        central_difference, rel=0.01
    )


def test_learns_skip_gram_features_regardless_of_task_count(spark, monkeypatch):
    def make_text(seed, shift):
        rng = random.Random(seed)
        return " ".join(
            f"a{n} x{rng.randrange(8)} b{(n + shift) % 8}"
            for n in rng.choices(range(8), k=40)
        )

    train_df = make_documents_df(
        spark, (make_text(seed, 0) for seed in range(200))
    ).repartition(5)
    model = language_model.train(train_df, SMALL_MODEL_CONFIG)
    aligned, shifted = (
        language_model.score(
            make_documents_df(spark, [make_text(-1, 0), make_text(-1, 1)]), model
        )
        .sort("doc_id")
        .collect()
    )
    assert (
        aligned.score > shifted.score + 20
        and abs(aligned.base_score - shifted.base_score) < 1
    )

    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 1000)
    monkeypatch.setattr(language_model, "_SUMS_PER_MERGE", 3)
    assert np.allclose(
        language_model.train(train_df, SMALL_MODEL_CONFIG).maxent.weights,
        model.maxent.weights,
        atol=1e-3,
    )


@pytest.mark.parametrize("gap", ["", "of "])
def test_distinguishes_rare_words_with_shared_prefix_as_context_and_target(spark, gap):
    def make_text(seed, shift):
        numbers = random.Random(seed).sample(range(150), 150)
        return " ".join(f"this{n} {gap}that{(n + shift) % 150}" for n in numbers)

    # More frequent words fill the shortlist, so all remaining words map to the same symbol.
    train_df = make_documents_df(
        spark, (f"{make_text(seed, 0)} {prose(seed, 200, 50)}" for seed in range(60))
    )
    model = language_model.train(train_df, SMALL_MODEL_CONFIG)
    aligned, shifted = (
        language_model.score(
            make_documents_df(spark, [make_text(-1, 0), make_text(-1, 7)]), model
        )
        .sort("doc_id")
        .collect()
    )
    assert aligned.score > shifted.score + 50 and aligned.base_score == pytest.approx(
        shifted.base_score
    )

    full_broadcast_model = language_model.train(
        train_df, replace(SMALL_MODEL_CONFIG, frequent_words=1000)
    )
    assert np.allclose(
        full_broadcast_model.maxent.weights, model.maxent.weights, atol=1e-3
    )


def test_deep_tree_assigns_normalized_per_word_probabilities():
    masses = np.array([900, 7, 2, 1, 300, 3, 2])
    sizes = np.array([1, 30, 2000, 1, 2, 111, 997])
    model = MaxEnt.untrained(masses, 4, ((1,), (2,)), 12, sizes)
    ranks = np.arange(sizes.sum())
    batch = ranks, np.arange(len(ranks) + 1)
    assert np.allclose(
        np.exp(model.log_probabilities(*batch)), masses.repeat(sizes) / (masses @ sizes)
    )
    weights = (
        np.random.default_rng(0).normal(size=model.weights.shape).astype(np.float32)
    )
    log_probs = replace(model, weights=weights).log_probabilities(*batch)
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5) and len(
        set(log_probs)
    ) > 0.95 * len(ranks)


@pytest.mark.parametrize("width", [2, 6, 10])
def test_words_map_to_correct_branch_for_any_even_tree_width(width):
    masses = np.array([90, 7, 1])
    sizes = np.array([1, 30, 500])
    ranks = np.arange(sizes.sum())
    log_probs = MaxEnt.untrained(masses, width, ((1,),), 8, sizes).log_probabilities(
        ranks, np.array([0, len(ranks)])
    )
    assert np.allclose(np.exp(log_probs), masses.repeat(sizes) / (masses @ sizes))


def test_context_does_not_cross_document_boundaries(random_model):
    ranks = np.random.default_rng(3).integers(16, size=12)
    offsets = np.array([0, 1, 3, 3, 10, 12])
    per_doc_log_probs = [
        random_model.log_probabilities(text, np.array([0, len(text)]))
        for text in np.split(ranks, offsets[1:-1])
    ]
    assert np.allclose(
        random_model.log_probabilities(ranks, offsets),
        np.concatenate(per_doc_log_probs),
    )


def test_peak_training_memory_is_bounded_by_weight_size(spark):
    documents_df = make_documents_df(
        spark, (prose(seed, 50, 200) for seed in range(30))
    )
    language_model.train(documents_df, replace(SMALL_MODEL_CONFIG, steps=1))
    tracemalloc.start()
    try:
        model = language_model.train(documents_df, ModelConfig(steps=2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.maxent.weights.any() and peak_bytes < 3.5 * model.maxent.weights.nbytes


def test_broadcasts_are_destroyed_after_each_step(spark, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast

    def get_live_broadcasts():
        return [
            broadcast for broadcast in broadcasts if broadcast._jbroadcast.isValid()
        ]

    def track_broadcast(value):
        assert not get_live_broadcasts()
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", track_broadcast)
    documents_df = make_documents_df(
        spark, (prose(seed, 50, 200) for seed in range(30))
    )
    scores_df = language_model.score(
        documents_df, language_model.train(documents_df, SMALL_MODEL_CONFIG)
    )
    assert broadcasts and not get_live_broadcasts()
    assert len(scores_df.collect()) == 30


@pytest.mark.parametrize(
    "training", [[], [None, "", "one ONE two", *(prose(n, 50, 200) for n in range(30))]]
)
def test_handles_edge_case_rows_and_rare_words(spark, training):
    eval_docs = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, prose(1, 50, 200))]
    documents_df = with_extra_columns(
        make_documents_df(spark, [], *eval_docs), "row", "score", "word"
    )
    rows = language_model.score(
        documents_df,
        language_model.train(make_documents_df(spark, training), SMALL_MODEL_CONFIG),
    ).collect()
    assert_same_rows(
        (row[:4] for row in rows), compute_unigram_scores(training, eval_docs)
    )
    assert all(-math.inf < row.score < 0 for row in rows)
