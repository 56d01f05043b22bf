import random
from collections import Counter

import numpy as np
import pytest

from airtally.llm import quality, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    stored_rows,
    table,
    with_extra_columns,
    split_words,
)

NEUTRAL_MODEL = quality.QualityModel(
    np.zeros(1 << quality.HASH_BITS, np.float32), 0.0, 1.0
)


def compute_reference_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_job_computes_exact_statistics_and_keeps_high_quality_documents(
    spark, small_dir
):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    expected = (
        compute_reference_statistics(row["doc_id"], row["text"])
        for row in stored_rows(small_dir, "documents")
    )
    assert_same_rows((row[:7] for row in rows), expected)
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)
    high_quality_ids = {
        row["doc_id"] for row in stored_rows(small_dir, "labels") if row["quality"]
    }
    assert all(
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    threshold_text = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 19),
        prose(1, 20),
        prose(1, 20),
        threshold_text,
        threshold_text.replace(prose(2, 1), ""),
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "a\n", "<b> ", "\n"], k=n)) for n in range(80)
    ]
    scored_df = quality.with_quality(make_documents_df(spark, texts), NEUTRAL_MODEL)
    expected = (compute_reference_statistics(*row) for row in enumerate(texts))
    assert_same_rows(
        scored_df.select("doc_id", *quality.STATISTIC_COLUMNS, "base_failed"), expected
    )


def test_model_trained_on_multiple_shards_is_accurate_and_calibrated_on_held_out_rows(
    spark, small_dir
):
    documents_df, labels_df = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = quality.train(
        documents_df, labels_df.filter("doc_id % 3 > 0"), shard_bytes=400_000
    )
    held_out_df = labels_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = quality.with_quality(documents_df.join(held_out_df, "doc_id"), model)
    predicted, actual = np.array(scored_df.select("quality", "label").collect()).T
    assert np.mean((predicted >= 0.5) == actual) > 0.96
    assert (
        abs(predicted.mean() - actual.mean()) < 0.04
        and np.mean((predicted - actual) ** 2) < 0.03
    )


def test_filter_preserves_duplicate_rows_and_columns_with_conflicting_names(spark):
    valid_df = with_extra_columns(
        make_documents_df(spark, [], *[(None, prose(1, 30))] * 2),
        "row",
        "kept",
        "n_words",
    )
    too_short_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS[:5]), "row", "kept", "n_words"
    )
    assert_same_rows(
        quality.drop_low_quality(valid_df.union(too_short_df), NEUTRAL_MODEL), valid_df
    )
    assert quality.drop_low_quality(valid_df.limit(0), NEUTRAL_MODEL).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, None)]])
def test_model_rejects_nothing_without_negative_labels(spark, labels):
    documents_df = make_documents_df(spark, [None, prose(1, 30), prose(2, 30)])
    model = quality.train(
        documents_df, table(spark, labels, "doc_id long, quality int")
    )
    assert quality.drop_low_quality(documents_df, model).count() == 2
