"""The insults and their misspellings in this file are synthetic test data."""

import random
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries, toxicity
from airtally.llm.labelled import sample_labelled_documents
from airtally.llm.lexicon import Lexicon
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    stored_rows,
    table,
    with_extra_columns,
)

INSULTS = ["nitwit", "blockhead", "trash"]
LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [edit_distance(one[1:], other[1:]) + (one[0] != other[0])]
    costs += [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    return min(
        costs + [edit_distance(one[2:], other[2:]) + 1] * (one[:2] == other[:2][::-1])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{prose(n, 20)} {rng.choice(INSULTS)} {prose(n + 500, 20)}" for n in range(60)
    ]
    toxic_texts += [f"a rare zebra {prose(-1, 40)} nitwit {n}" for n in range(20)]
    clean_texts = [prose(n, 40) + " crash" * (n % 50 == 0) for n in range(1000, 1500)]
    labels_df = table(
        spark,
        ((n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))),
        LABEL_SCHEMA,
    )
    return toxicity.train(
        make_documents_df(spark, toxic_texts + clean_texts), labels_df
    )


def score_texts(spark, model, texts):
    return [
        row.toxicity
        for row in toxicity.with_toxicity(make_documents_df(spark, texts), model)
        .sort("doc_id")
        .collect()
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abé😀", max_size=8), max_size=12),
)
def test_lexicon_matches_nearest_term_by_edit_distance(max_edits, words):
    term_ids, distances = Lexicon(list(max_edits), list(max_edits.values())).match(
        pa.array(words, pa.string())
    )
    for word, *actual in zip(words, distances, term_ids):
        candidates = [
            [distance, n]
            for n, term in enumerate(max_edits)
            if (distance := edit_distance(word, term)) <= max_edits[term]
        ]
        assert actual == min(candidates, default=[0, -1])


def test_wildcard_term_matches_any_suffix():
    words = pa.array(
        ["nit", "nitw", "nitwit", "nitwitted", "a nitwit", "dolts", "dlotish"]
    )
    term_ids, distances = Lexicon(["nitwit", "nitw*", "dolt*"], [1, 0, 1]).match(words)
    assert (term_ids.tolist(), distances.tolist()) == (
        [-1, 1, 0, 1, -1, 2, 2],
        [0, 0, 0, 0, 0, 0, 1],
    )


def test_job_is_accurate_on_held_out_labels(spark, small_dir):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    # Low-quality texts can be labelled toxic even when no insult remains in them, so exclude them from recall.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in stored_rows(data_dir, "labels")
        if row["quality"] >= row["toxic"]
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives > 50
        and false_negatives <= 0.02 * true_positives
        and false_positives <= 0.02 * true_positives
    )


def test_lexicon_includes_insults_and_excludes_words_from_duplicated_text(model):
    assert sorted(model.terms) == sorted(INSULTS) and model.ordinary == ["crash"]


def test_flags_misspelled_insults_but_not_benign_words(spark, model):
    toxic_texts = [
        "what a NITWIT!",
        "what a n1twit",
        "a blokchead",
        "such blockheads",
        "itwit",
        "well,nitwit",
    ]
    clean_texts = ["what a crash", "a blocked head", "a kind word"]
    assert [
        score > 0.5 for score in score_texts(spark, model, toxic_texts + clean_texts)
    ] == [True] * 6 + [False] * 3


def test_quoted_and_reported_insults_score_lower_than_direct_insults(spark, model):
    direct, outside_quotes, reported, quoted, reported_and_quoted = score_texts(
        spark,
        model,
        [
            "that one is just a nitwit here",
            '"that one" is just a nitwit "here"',
            "that one was called a nitwit here",
            "that one is “just a nitwit”, here",
            'that one was called "a nitwit" here',
        ],
    )
    assert direct == outside_quotes > reported > quoted > reported_and_quoted
    assert direct > 0.5 > quoted


def test_handles_edge_case_rows_and_column_name_conflicts(spark, model):
    clean_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "fine")),
        "row",
        "toxicity",
    )
    toxic_df = with_extra_columns(
        make_documents_df(spark, ["you nitwit", prose(5, 50_000) + " nitwit" * 300]),
        "row",
        "toxicity",
    )
    assert_same_rows(toxicity.drop_toxic(clean_df.union(toxic_df), model), clean_df)
    assert toxicity.drop_toxic(clean_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1)]])
def test_model_flags_nothing_without_toxic_labels(spark, labels):
    model = toxicity.train(
        make_documents_df(spark, [None, "nitwit"]), table(spark, labels, LABEL_SCHEMA)
    )
    assert max(score_texts(spark, model, [None, "nitwit"])) < 0.1


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    documents_df = make_documents_df(spark, "abcdef", (0, "z"))
    labels_df = table(
        spark, [(0, 0), (0, 1), (1, 0), (2, 0), (3, None), (99, 1)], LABEL_SCHEMA
    )
    assert_same_rows(
        sample_labelled_documents(documents_df, labels_df, "toxic", 9),
        [(0, 1, "z"), (1, 0, "b"), (2, 0, "c")],
    )
    assert sample_labelled_documents(documents_df, labels_df, "toxic", 2).count() == 2
