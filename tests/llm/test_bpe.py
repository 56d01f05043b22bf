import hashlib
import os
import random
from pathlib import Path

import pytest

from airtally.llm import bpe, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    stored_rows,
    table,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_digests_match_reference_tokenizer(spark, tiny_dir, tokenizer):
    def build_expected_row(row):
        ids = encode_with_reference(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_same_rows(
        queries.token_digests(spark, tiny_dir),
        map(build_expected_row, stored_rows(tiny_dir, "documents")),
    )


@pytest.mark.parametrize("frequent_words", [0, 2500])
def test_encodes_edge_case_texts_on_both_join_paths(spark, tokenizer, frequent_words):
    rng = random.Random(0)
    fragments = [
        *" \t\n  ́​İΣßa1'!😀",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "ᄀ",
        "ᅡ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "another text"),
        (None, "no id"),
        (None, "nor here"),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, [], *rows), "word", "ids", "position"
    )
    encoded = bpe.encode(documents, tokenizer, frequent_words)
    assert_same_rows(
        encoded,
        ((doc_id, encode_with_reference(tokenizer, text)) for doc_id, text in rows),
    )


def test_round_trip_handles_edge_cases_and_duplicate_rows(spark, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    documents = with_extra_columns(
        make_documents_df(spark, [], *rows), "ids", "outline"
    )
    encoded = (
        (doc_id, encode_with_reference(tokenizer, text)) for doc_id, text in rows
    )
    expected = (
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )
    assert_same_rows(bpe.round_trip(documents, tokenizer, frequent_words=5), expected)


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    words = bpe.build_word_table(
        make_documents_df(spark, ["to be\tTo", "be be", None]), tokenizer
    )
    assert_same_rows(
        words,
        (
            (word, count, encode_with_reference(tokenizer, word))
            for word, count in [("to", 1), ("To", 1), ("be", 3)]
        ),
    )


def test_decode_preserves_rows_and_columns_without_shuffle(spark, tokenizer):
    token_id_lists = [
        None,
        [],
        [49407],
        [320, None, 999_999, 321],
        [999_999],
        list(range(30_000)),
        [5],
        [5],
    ]
    encoded = table(
        spark, ((7, ids) for ids in token_id_lists), "doc_id long, ids array<int>"
    )
    encoded = with_extra_columns(encoded, "id", "row", "piece", "text")
    decoded = bpe.decode(encoded, tokenizer)
    expected_texts = (
        tokenizer.decode(
            [token_id for token_id in ids or [] if token_id is not None],
            skip_special_tokens=False,
        )
        for ids in token_id_lists
    )
    assert_same_rows(
        decoded, ((7, "id", "row", "piece", text) for text in expected_texts)
    )
    assert "partitioning" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_empty_output(spark, tokenizer):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()
    assert bpe.round_trip(make_documents_df(spark, []), tokenizer).isEmpty()


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="each word on its own"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
