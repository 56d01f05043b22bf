"""Word tokenization on ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import get_list_offsets

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Longer words never count as frequent, which bounds the frequent-word table in bytes as well as in rows.
_MAX_FREQUENT_WORD_LENGTH = 64
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: `codes` holds each word's index into `distinct`, in text order."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            get_list_offsets(word_lists),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its characters."""
        return hash_strings(self.distinct)[self.codes]

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in a large vocabulary, or -1 if it is out of vocabulary."""
        vocab_codes = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        matched_indices = np.flatnonzero(vocab_codes >= 0)
        indices = np.full(len(self.distinct), -1, np.int32)
        indices[vocab_codes[matched_indices]] = matched_indices
        return indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def is_frequent(counts: DataFrame, max_words: int) -> Column:
    """Return a predicate that selects at most `max_words` of the most frequent words in a `word`, `count` table.

    These are the hot keys in any join on words, and are few enough to broadcast. The cutoff comes from a histogram of
    a few hundred buckets, which avoids sorting the vocabulary.
    """
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    for cutoff, num_words in sorted(
        counts.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            return is_short & (bucket > cutoff)
    return is_short
