import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.arrays import iter_chunk_slices
from airtally.llm.words import Words, is_frequent
from tests.llm.corpora import table, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1c\x85 é😀")))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.distinct.take(words.codes).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]


def test_chunks_are_bounded_and_cover_every_text():
    texts = pa.array(["a" * 900, None, "b" * 9000, "", *["c" * 600] * 20])
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, 2000)]
    assert pa.concat_arrays(chunks) == texts
    assert all(
        sum(len(text or "") for text in chunk.to_pylist()[:-1]) <= 2000
        for chunk in chunks
    )


def test_frequent_words_are_bounded_in_number_and_length(spark):
    counts_df = table(
        spark,
        [("a", 90), ("b", 40), ("c", 5), ("d", 5), ("e" * 100, 999)],
        "word string, count long",
    )
    for max_words, expected in (0, ""), (3, "ab"), (4, "abcd"):
        assert {
            row.word
            for row in counts_df.filter(is_frequent(counts_df, max_words)).collect()
        } == set(expected)
