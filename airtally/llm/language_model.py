"""Score documents with a language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. Every distinct training token has a unique
rank, which a maximum-entropy model predicts from n-grams and skip-grams of the preceding whole words.

Words with the same prefix also share a symbol, unless they are among the most frequent. Symbols place such words in
neighbouring classes and add features that remain informative after a rare word. Each shared symbol reserves one count
for out-of-vocabulary words, so the probabilities sum to 1.

Training uses synchronous mini-batch gradient ascent. Each step reads a disjoint subset of the documents. Tasks compute
partial gradient sums, which are merged by tree aggregation, and the final tasks compute the weight updates. The
vocabulary stays in a DataFrame; only its frequent words are broadcast.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    rechunk_batches,
    get_list_offsets,
    lengths_to_offsets,
    segment_sums,
)
from airtally.llm.maxent import Contexts, MaxEnt, compute_scaled_gradient
from airtally.llm.words import Words, hash_strings, is_frequent
from airtally.storage.scratch import materialize_with_cleanup

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

_TOKENS_PER_TASK = 3_000_000
_NUM_SHARDS = 64
_SUMS_PER_MERGE = 128
_RANK_BYTES_PER_CHUNK = 1 << 19
# Texts are under 2 GB, so a word's position fits in this many bits and can be packed into one integer with its rank.
_POSITION_BITS = 30


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Each softmax has `width` branches, and features are hashed into 2**`hash_bits` rows.

    `contexts` are features over whole words, and `symbol_contexts` are features over their symbols. At most
    `shortlist` of the `symbols` represent a single token. No setting limits the vocabulary size.
    """

    width: int = 16
    symbols: int = 1024
    shortlist: int = 256
    stem_letters: int = 2
    contexts: Contexts = ((1,), (1, 2), (2,), (3,))
    symbol_contexts: Contexts = ((1,), (2,))
    hash_bits: int = 18
    steps: int = 6
    frequent_words: int = 1 << 19


@dataclass(frozen=True)
class Alphabet:
    """Maps tokens to symbols. Shortlisted tokens get their own symbol; the rest are bucketed by prefix hash."""

    shortlist: list[str]
    size: int
    stem_letters: int

    def symbols_of(self, tokens: pa.Array) -> np.ndarray:
        shortlist_indices = (
            pc.index_in(tokens, value_set=pa.array(self.shortlist, tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        stems = pc.utf8_slice_codeunits(
            tokens, 0, self.stem_letters
        ).dictionary_encode()
        stem_buckets = (
            hash_strings(stems.dictionary) % np.uint64(self.size - len(self.shortlist))
        ).view(np.int64)
        return np.where(
            shortlist_indices >= 0,
            shortlist_indices,
            len(self.shortlist) + stem_buckets[stems.indices.to_numpy()],
        )


@dataclass(frozen=True)
class RankRuns:
    """Run-length encoding of the ranks, ordered by symbol and then by descending count.

    Each run covers `sizes` tokens with the same symbol and count.
    """

    symbols: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @property
    def symbol_starts(self) -> np.ndarray:
        """The first rank of each symbol, followed by the total number of ranks."""
        return lengths_to_offsets(self.sizes)[
            np.searchsorted(self.symbols, np.arange(self.symbols[-1] + 2))
        ]

    @property
    def rank_type(self) -> np.dtype:
        return np.promote_types(np.min_scalar_type(self.sizes.sum()), np.uint32)


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, held on the driver for `frequent` training tokens and in a DataFrame for `rare` ones."""

    frequent: pa.RecordBatch
    rare: DataFrame
    alphabet: Alphabet
    runs: RankRuns

    @property
    def tokens(self) -> int:
        """The total number of tokens in the training texts."""
        return int(self.runs.counts @ self.runs.sizes)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    maxent: MaxEnt


def train(documents: DataFrame, design: ModelConfig = ModelConfig()) -> LanguageModel:
    """Train a model on the full text of every document.

    Duplicate rows are counted each time. Empty input gives a uniform distribution over symbols.
    """
    vocabulary = _build_vocabulary(documents, design)
    return _fit_model(
        _encode_documents(documents.select("doc_id", "text"), vocabulary),
        vocabulary,
        design,
    )


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same under a unigram
    model with add-one smoothing. A null or empty text contains only the end token. Duplicate rows and null ids are
    scored like any other row.
    """
    return _score_encoded(
        _encode_documents(documents.select("doc_id", "text"), model.vocabulary), model
    )


def train_and_score(
    documents: DataFrame, is_training: Column, design: ModelConfig = ModelConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching `is_training` and score all rows, encoding the documents only once."""
    vocabulary = _build_vocabulary(documents.filter(is_training), design)
    encoded = _encode_documents(
        documents.select("doc_id", is_training.alias("training"), "text"), vocabulary
    )
    model = _fit_model(encoded.filter("training"), vocabulary, design)
    return model, _score_encoded(encoded, model)


def _build_vocabulary(documents: DataFrame, design: ModelConfig) -> Vocabulary:
    if design.width % 2 or not 0 < design.shortlist < design.symbols:
        raise ValueError(
            "The width must be even, and the shortlist hold the end mark and leave symbols for the rest"
        )
    partial_counts = documents.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    counts = materialize_with_cleanup(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    top_words = (
        counts.filter(F.col("word") != END_TOKEN)
        .orderBy(F.desc("count"), "word")
        .limit(design.shortlist - 1)
    )
    alphabet = Alphabet(
        [END_TOKEN, *(row.word for row in top_words.collect())],
        design.symbols,
        design.stem_letters,
    )

    ranked = _assign_ranks(counts, alphabet)
    runs = ranked.groupBy("symbol", "count").agg(F.count("*").alias("size")).toArrow()
    runs = RankRuns(
        *(
            column.to_numpy()
            for column in runs.sort_by(
                [("symbol", "ascending"), ("count", "descending")]
            )
        )
    )
    frequent_filter = is_frequent(counts, design.frequent_words)
    known_words = ranked.filter(F.col("count") > 0)
    frequent_ranks = (
        known_words.filter(frequent_filter).select("word", "rank").toArrow()
    )
    frequent_ranks = pa.record_batch(
        [column.combine_chunks() for column in frequent_ranks],
        names=frequent_ranks.column_names,
    )
    return Vocabulary(
        frequent_ranks,
        known_words.filter(~frequent_filter).select("word", "rank"),
        alphabet,
        runs,
    )


def _assign_ranks(counts: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Add `symbol` and `rank` columns, plus an out-of-vocabulary (OOV) row ranked last in each symbol that needs it."""

    def add_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("symbol", pa.array(alphabet.symbols_of(batch["word"])))
            for batch in batches
        )

    oov_symbols = counts.sparkSession.range(
        0 if counts.isEmpty() else len(alphabet.shortlist), alphabet.size, 1, 1
    )
    oov_rows = oov_symbols.select(F.lit(None), F.lit(0), "id")
    tokens = counts.mapInArrow(
        add_symbols, "word string, count long, symbol long"
    ).union(oov_rows)
    sort_keys = "symbol", F.desc("count"), "word"
    index_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize_with_cleanup(
        tokens.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_cols)
    )
    partition_ids, sizes, min_ids = zip(
        *sorted(indexed.groupBy("part").agg(F.count("*"), F.min("place")).collect())
    )
    rank_offsets = F.map_from_arrays(
        F.lit(list(partition_ids)),
        F.lit((lengths_to_offsets(sizes)[:-1] - min_ids).tolist()),
    )
    return indexed.select(
        "word",
        "count",
        "symbol",
        (F.col("place") + rank_offsets[F.col("part")]).alias("rank"),
    )


def _encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with its token `ranks`. Rare words are encoded as OOV, with their actual ranks in `rare`."""
    alphabet = vocabulary.alphabet
    rank_type = vocabulary.runs.rank_type
    last_ranks = vocabulary.runs.symbol_starts - 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use large chunks: each one requires a scan of all frequent words, however few of them it contains.
        for batch in rechunk_batches(batches, "text", 4 * CHUNK_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            vocab_indices = words.places_in(frequent_broadcast.value["word"])
            ranks = np.empty(len(vocab_indices), rank_type)
            ranks[vocab_indices < 0] = last_ranks[
                alphabet.symbols_of(words.distinct.filter(vocab_indices < 0)) + 1
            ]
            ranks[vocab_indices >= 0] = frequent_broadcast.value["rank"].to_numpy()[
                vocab_indices[vocab_indices >= 0]
            ]
            # The end token is the only token of the first symbol, so its rank is 0.
            ranks = np.insert(ranks[words.codes], words.offsets[1:], 0)
            encoded_texts = [
                ranks[start:stop].tobytes()
                for start, stop in pairwise(lengths_to_offsets(words.counts + 1))
            ]
            rare_positions = np.flatnonzero((vocab_indices < 0)[words.codes])
            offsets = np.searchsorted(rare_positions, words.offsets)
            yield (
                batch.drop_columns("text")
                .append_column("ranks", pa.array(encoded_texts, pa.binary()))
                .append_column(
                    "word",
                    to_list_array(
                        words.distinct.take(words.codes[rare_positions]), offsets
                    ),
                )
                .append_column(
                    "place",
                    to_list_array(
                        rare_positions - words.offsets[:-1].repeat(np.diff(offsets)),
                        offsets,
                    ),
                )
            )

    schema = f"{documents.drop('text').schema.toDDL()}, ranks binary, word array<string>, place array<long>"
    with _scoped_broadcast(
        documents.sparkSession, vocabulary.frequent
    ) as frequent_broadcast:
        encoded = materialize_with_cleanup(
            documents.mapInArrow(encode, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
    rare_ranks = (
        encoded.select("row", F.inline(F.arrays_zip("word", "place")))
        .join(vocabulary.rare, "word")
        .select(
            "row", (F.shiftleft("rank", _POSITION_BITS) + F.col("place")).alias("rare")
        )
        .repartition("row")
        .groupBy("row")
        .agg(F.collect_list("rare").alias("rare"))
    )
    return materialize_with_cleanup(
        encoded.join(rare_ranks, "row", "left").drop("row", "word", "place")
    )


def _decode_ranks(
    batch: pa.RecordBatch, rank_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ranks of an encoded batch and the offsets of its texts."""
    ranks = np.frombuffer(b"".join(batch["ranks"].to_pylist()), rank_type).astype(
        np.int64
    )
    offsets = lengths_to_offsets(
        pc.binary_length(batch["ranks"]).to_numpy() // rank_type.itemsize
    )
    rare_ranks, positions = np.divmod(
        batch["rare"].flatten().to_numpy(), 1 << _POSITION_BITS
    )
    ranks[offsets[:-1].repeat(np.diff(get_list_offsets(batch["rare"]))) + positions] = (
        rare_ranks
    )
    return ranks, offsets


def _fit_model(
    encoded: DataFrame, vocabulary: Vocabulary, design: ModelConfig
) -> LanguageModel:
    runs = vocabulary.runs
    maxent = MaxEnt.untrained(
        runs.counts + 1, design.width, design.contexts, design.hash_bits, runs.sizes
    )
    maxent = replace(
        maxent,
        symbol_contexts=design.symbol_contexts,
        symbol_starts=tuple(runs.symbol_starts.tolist()),
    )
    num_tasks = math.ceil(max(vocabulary.tokens, 1) / design.steps / _TOKENS_PER_TASK)
    for step in range(design.steps):
        minibatch = encoded.filter(
            F.pmod(F.xxhash64("doc_id"), design.steps) == step
        ).select("ranks", "rare")
        maxent = maxent.stepped(
            _compute_ascent_shards(minibatch, num_tasks, runs.rank_type, maxent),
            _learning_rate(step, design.steps),
        )
    return LanguageModel(vocabulary, maxent)


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maxent, runs = model_broadcast.value
        run_ends = np.cumsum(runs.sizes)
        is_known = runs.counts > 0
        unigram_log_probs = np.log10(
            (runs.counts + 1) / ((runs.counts + is_known) @ runs.sizes + 1)
        )
        for batch in rechunk_batches(batches, "ranks", _RANK_BYTES_PER_CHUNK):
            ranks, offsets = _decode_ranks(batch, runs.rank_type)
            run_indices = np.searchsorted(run_ends, ranks, "right")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": segment_sums(is_known[run_indices], offsets),
                    "base_score": segment_sums(
                        unigram_log_probs[run_indices], offsets, np.float64
                    ),
                    "score": segment_sums(
                        maxent.log_probabilities(ranks, offsets), offsets, np.float64
                    )
                    / math.log(10),
                }
            )

    schema = f"{encoded.select('doc_id').schema.toDDL()}, n_tokens long, n_known long, base_score double, score double"
    with _scoped_broadcast(
        encoded.sparkSession, (model.maxent, model.vocabulary.runs)
    ) as model_broadcast:
        return materialize_with_cleanup(
            encoded.select("doc_id", "ranks", "rare").mapInArrow(score_batches, schema)
        )


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast `value` and destroy it on exit. Results that depend on it must be materialized inside the block.

    `unpersist` would free only the executors' copies.
    """
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _learning_rate(step: int, steps: int) -> float:
    """Decay the learning rate linearly, so that mini-batch noise in the last steps does not degrade the model."""
    return 1.75 - step / steps


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, "text", 2 * CHUNK_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch(
            {"word": pa.array([END_TOKEN], words.distinct.type), "count": [len(batch)]}
        )


def _compute_ascent_shards(
    encoded: DataFrame, num_tasks: int, rank_type: np.dtype, maxent: MaxEnt
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the scaled gradient over all texts as `(start_row, gradient)` shards for `MaxEnt.stepped`.

    Each task's counts are sharded by row range, and the shards are summed independently. The counts stay on the
    executors, and the result is fetched one partition at a time.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = model_broadcast.value.empty_counts()
        for batch in rechunk_batches(batches, "ranks", _RANK_BYTES_PER_CHUNK):
            model_broadcast.value.add_counts(*_decode_ranks(batch, rank_type), counts)
        shard_size = math.ceil(counts.shape[1] / _NUM_SHARDS)
        for start_row in range(0, counts.shape[1], shard_size):
            yield pa.record_batch(
                {
                    "slab": [start_row],
                    "sums": [counts[:, start_row : start_row + shard_size].tobytes()],
                }
            )

    def merge_shards(shards: pa.Table) -> pa.Table:
        return shards.select(["slab", "branch"])[:1].append_column(
            "sums", [[_sum_shards(shards).tobytes()]]
        )

    def compute_gradient(shards: pa.Table) -> pa.Table:
        return shards.select(["slab"])[:1].append_column(
            "step",
            [[compute_scaled_gradient(_sum_shards(shards).reshape(2, -1)).tobytes()]],
        )

    with _scoped_broadcast(encoded.sparkSession, maxent) as model_broadcast:
        shards = encoded.coalesce(num_tasks).mapInArrow(
            count_features, "slab long, sums binary"
        )
        shards = shards.withColumn("branch", F.spark_partition_id())
        while (num_tasks := math.ceil(num_tasks / _SUMS_PER_MERGE)) > 1:
            branches = shards.withColumn("branch", F.col("branch") % num_tasks).groupBy(
                "slab", "branch"
            )
            shards = branches.applyInArrow(
                merge_shards, "slab long, branch int, sums binary"
            )
        gradients = materialize_with_cleanup(
            shards.groupBy("slab").applyInArrow(
                compute_gradient, "slab long, step binary"
            )
        )
    for start_row, gradient in gradients.toLocalIterator():
        yield start_row, np.frombuffer(gradient, np.float32).reshape(
            -1, maxent.weights.shape[1]
        )


def _sum_shards(shards: pa.Table) -> np.ndarray:
    partial_sums = [
        np.frombuffer(buffer, np.float32) for buffer in shards["sums"].to_pylist()
    ]
    return np.sum(partial_sums, axis=0, dtype=float).astype(np.float32)
