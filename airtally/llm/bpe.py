"""Byte-pair encoding via a lookup table of distinct words, and decoding via a lookup table of pieces.

A corpus has far fewer distinct words than word occurrences, so each word is encoded once and its token ids are joined
back to its occurrences. Word frequencies are heavily skewed, so the join is split in two: a bounded number of frequent
words are broadcast and looked up map-side, and only the occurrences of rare words are shuffled.
"""

import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtally.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    rechunk_batches,
    get_list_offsets,
    with_text_metrics,
)
from airtally.llm.words import WHITESPACE_PATTERN, Words, is_frequent
from airtally.operators.joins import null_safe_join
from airtally.storage.scratch import (
    new_scratch_path,
    scratch_scope,
    materialize_with_cleanup,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_FREQUENT_WORDS = 1 << 19

_PROBE_TEXT = " It's  two\tLines,\n\n2024 finé. "

_BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local file, defaulting to the word-level tokenizer in `TOKENIZER_DIR`.

    It must encode words independently and drop the whitespace between them. Truncation and padding are disabled.
    """
    tokenizer = Tokenizer.from_file(
        str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *ids_per_word = _encode_texts(
        tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()]
    )
    if text_ids != list(chain(*ids_per_word)) or tokenizer.decoder is not None:
        raise ValueError(
            "The tokenizer must encode each word on its own, and decode by joining pieces with spaces"
        )
    return tokenizer


def build_word_table(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` in the documents with its `count` and token `ids`."""
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_tokenizer = Tokenizer.from_str(tokenizer_json.value)
        for words in batches:
            yield pa.array(
                _encode_texts(local_tokenizer, words.to_pylist()), pa.list_(pa.int32())
            )

    words = documents.select(
        F.explode(F.split("text", WHITESPACE_PATTERN)).alias("word")
    ).filter(F.col("word") != "")
    return (
        words.groupBy("word")
        .count()
        .withColumn("ids", F.arrow_udf(encode_words, "array<int>")("word"))
    )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without adding special tokens.

    Null or blank text yields no ids. Duplicate rows and rows with a null or non-unique id each get their own result.
    """
    indexed_docs, encode_batches = _prepare_encoding(
        documents, tokenizer, frequent_words
    )
    return indexed_docs.mapInArrow(encode_batches, _encoded_schema(documents))


def build_piece_table(tokenizer: Tokenizer) -> pa.RecordBatch:
    """Return the vocabulary as a lookup table from `id` to `piece`."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    return pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `ids` with the decoded `text`: the pieces, including special tokens, joined by spaces.

    Null and out-of-vocabulary ids are skipped, and a null or empty list yields empty text. Other columns and duplicate
    rows are preserved. The piece table is bounded by the vocabulary size, so it is broadcast and hash-joined with the
    ids within each batch; tokens keep their order and are never exploded into rows.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "ids", CHUNK_BYTES // 2):
            yield batch.drop_columns("ids").append_column(
                "text", _join_pieces(batch["ids"], pieces.value)
            )

    df = encoded.drop("text")
    return df.mapInArrow(
        decode_batches, df.drop("ids").withColumn("text", F.lit("")).schema
    )


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Encode and then decode each row, returning its `doc_id`, token `ids` and decoded `text`.

    Both steps share one Python worker per task, whereas chaining `encode` and `decode` needs two and serializes the
    ids to the JVM and back.
    """
    indexed_docs, encode_batches = _prepare_encoding(
        documents, tokenizer, frequent_words
    )
    pieces = documents.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer))

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches):
            yield batch.append_column("text", _join_pieces(batch["ids"], pieces.value))

    return indexed_docs.mapInArrow(
        encode_and_decode, f"{_encoded_schema(documents)}, text string"
    )


def _encoded_schema(documents: DataFrame) -> str:
    return f"{documents.select('doc_id').schema.toDDL()}, ids array<int>"


def _prepare_encoding(
    documents: DataFrame, tokenizer: Tokenizer, frequent_words: int
) -> tuple[DataFrame, _BatchMap]:
    """Return each row's word indices (`outline`) and `rare_ids`, and a function that maps those rows to token ids."""
    spark = documents.sparkSession
    join_keys = ["doc_id", "text_hash"]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rare_ids_path = new_scratch_path(spark, "rare-ids")
    with scratch_scope(spark):
        word_table = materialize_with_cleanup(build_word_table(documents, tokenizer))
        is_frequent_word = is_frequent(word_table, frequent_words)
        frequent_table = (
            word_table.filter(is_frequent_word).select("word", "ids").toArrow()
        )
        frequent_vocab, frequent_ids = (
            spark.sparkContext.broadcast(column.combine_chunks())
            for column in frequent_table
        )

        rare_words = with_text_metrics(
            texts,
            lambda chunk: _extract_rare_words(chunk, frequent_vocab),
            rare="array<string>",
        )
        occurrences = rare_words.select(
            *join_keys, F.posexplode_outer("rare").alias("position", "word")
        ).dropna(subset="word")
        occurrence_ids = materialize_with_cleanup(
            occurrences.join(word_table.filter(~is_frequent_word), "word").select(
                *join_keys, "position", "ids"
            )
        )
        sorted_by_position = F.array_sort(F.collect_set(F.struct("position", "ids")))
        rare_ids = materialize_with_cleanup(
            occurrence_ids.groupBy(*join_keys).agg(
                sorted_by_position.ids.alias("rare_ids")
            ),
            rare_ids_path,
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "outline", CHUNK_BYTES // 4):
            ids = _expand_to_token_ids(
                batch["outline"], frequent_ids.value, batch["rare_ids"].flatten()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    indexed_docs = with_text_metrics(
        texts,
        lambda chunk: _encode_word_indices(chunk, frequent_vocab),
        outline="binary",
    ).drop("text")
    return (
        null_safe_join(indexed_docs, rare_ids, join_keys, "left").select(
            "doc_id", "outline", "rare_ids"
        ),
        encode_batches,
    )


def _join_pieces(ids: pa.Array, pieces: pa.RecordBatch) -> pa.Array:
    matches = pc.index_in(ids.flatten(), value_set=pieces["id"])
    offsets = np.searchsorted(np.flatnonzero(matches.is_valid()), get_list_offsets(ids))
    return pc.binary_join(
        to_list_array(pieces["piece"].take(matches.drop_null()), offsets), " "
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    return (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)


def _extract_rare_words(
    texts: pa.Array, frequent_vocab: Broadcast
) -> dict[str, pa.Array]:
    """Return the words of each text that are not in `frequent_vocab`, in their original order."""
    words = Words.of(texts)
    positions = np.flatnonzero((words.places_in(frequent_vocab.value) < 0)[words.codes])
    return {
        "rare": to_list_array(
            words.distinct.take(words.codes[positions]),
            np.searchsorted(positions, words.offsets),
        )
    }


def _encode_word_indices(
    texts: pa.Array, frequent_vocab: Broadcast
) -> dict[str, pa.Array]:
    """Encode each text as indices into `frequent_vocab` (-1 for rare words), compressed to reduce shuffle size."""
    words = Words.of(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    byte_planes = (
        words.places_in(frequent_vocab.value)[words.codes]
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    compressed = [
        compressor.compress(byte_planes[:, start:stop].tobytes())
        for start, stop in pairwise(words.offsets)
    ]
    return {"outline": pa.array(compressed, pa.binary())}


def _expand_to_token_ids(
    compressed_indices: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Expand each row's compressed word indices to token ids, consuming `rare_ids` in order for the rare words."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
        for blob in compressed_indices.to_pylist()
    ]
    word_indices = np.ascontiguousarray(np.hstack(byte_planes).T).view(np.int32).ravel()
    is_rare = word_indices < 0
    combined_ids = pa.concat_arrays(
        [rare_ids, frequent_ids.take(word_indices[~is_rare]).cast(rare_ids.type)]
    )
    ids_per_word = combined_ids.take(
        np.where(is_rare, np.cumsum(is_rare), len(rare_ids) + np.cumsum(~is_rare)) - 1
    )
    doc_offsets = np.cumsum([0, *(planes.shape[1] for planes in byte_planes)])
    return to_list_array(
        ids_per_word.flatten(), get_list_offsets(ids_per_word)[doc_offsets]
    )
