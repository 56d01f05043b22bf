"""A maximum-entropy next-word model with hashed context features and a class-factored softmax.

Words are grouped into nested classes by frequency, and p(word) = p(class) * p(subclass | class) * ... (Goodman, 2001),
so a prediction takes only a few small softmaxes, even for a large vocabulary. Each context (an n-gram or skip-gram of
preceding words) is hashed together with a class to select one row of weights for that class's branches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from airtally.llm.arrays import GOLDEN_RATIO, segment_indices, mix_hash64
from airtally.llm.word_tree import WordTree

Contexts = tuple[tuple[int, ...], ...]

# Small enough for a batch's logits to fit in the CPU cache.
_TOKENS_PER_BATCH = 1 << 11
# Additive smoothing for observed and expected counts, so that rare contexts get only small weight updates.
_PSEUDO_COUNT = 1.0
# Weights are partitioned by tree level, so that the strong weights of large classes do not collide with those of small
# classes. Lower levels are further partitioned by top-level class, so that a batch's working set fits in the cache.
_LEVEL_BITS, _TOP_CLASS_BITS = 2, 4


@dataclass(frozen=True)
class MaxEnt:
    """A model over word ranks in `tree`, whose width must be even. Each of `contexts` lists its lookback distances.

    Every softmax uses its branches' log priors as a bias, so all-zero `weights` give a unigram model.
    `symbol_contexts` use only the `symbol_starts` range that contains a word, which helps after a rare word.
    """

    contexts: Contexts
    tree: WordTree
    weights: np.ndarray
    symbol_contexts: Contexts = ()
    symbol_starts: tuple[int, ...] = ()

    @classmethod
    def untrained(
        cls,
        frequencies: np.ndarray,
        width: int,
        contexts: Contexts,
        hash_bits: int,
        run_lengths: np.ndarray | int = 1,
    ) -> Self:
        """Create a model with zero weights, where run i has `run_lengths[i]` words of frequency `frequencies[i]`."""
        tree = WordTree.of(
            frequencies, np.broadcast_to(run_lengths, len(frequencies)), width
        )
        return cls(contexts, tree, np.zeros((1 << hash_bits, width), np.float32))

    def log_probabilities(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each word given the preceding words in its text."""
        sort_order = np.argsort(ranks)
        sorted_log_probs = np.zeros(len(ranks))
        log_probs = np.empty(len(ranks))
        for positions, _, targets, logits in self._predictions(
            ranks, offsets, sort_order
        ):
            target_logits = logits.take(
                np.arange(0, logits.size, logits.shape[1]) + targets
            )
            sorted_log_probs[positions] += target_logits - np.log(
                np.einsum("ij->i", np.exp(logits, out=logits))
            )
        log_probs[sort_order] = sorted_log_probs
        return log_probs

    def add_counts(
        self, ranks: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate each weight's observed feature count into `counts[0]` and its expected count into `counts[1]`.

        Their difference is the gradient of the log-likelihood.
        """
        width = self.weights.shape[1]
        # Scatter-add cost is per element, so view adjacent floats as complex numbers to add two at a time.
        observed = counts[0].reshape(-1)
        expected = counts[1].view(np.complex64).T
        for _, rows, targets, logits in self._predictions(
            ranks, offsets, np.argsort(ranks)
        ):
            probabilities = np.exp(logits, out=logits)
            probabilities /= np.einsum("ij->i", probabilities)[:, None]
            np.add.at(observed, (rows * width + targets).reshape(-1), np.float32(1))
            increments = np.empty(rows.shape, np.complex64)
            for column, pairs in zip(
                expected, probabilities.view(np.complex64).T.copy()
            ):
                increments[:] = pairs
                np.add.at(column, rows.reshape(-1), increments.reshape(-1))

    def empty_counts(self) -> np.ndarray:
        return np.zeros((2, *self.weights.shape), np.float32)

    def stepped(
        self, shards: Iterable[tuple[int, np.ndarray]], learning_rate: float
    ) -> Self:
        """Return the model after one gradient ascent step. Each shard is a `(start_row, scaled_gradient)` pair."""
        weights = self.weights.copy()
        num_features = len(self.contexts + self.symbol_contexts)
        for start_row, gradient in shards:
            weights[start_row : start_row + len(gradient)] += (
                np.float32(learning_rate / num_features) * gradient
            )
        return replace(self, weights=weights)

    def _predictions(
        self, ranks: np.ndarray, offsets: np.ndarray, sort_order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Compute the logits for each tree level and batch of tokens, using `sort_order` to sort the tokens by rank.

        Yields the tokens' sorted positions, the active weight rows for each feature, the target branches and logits.
        """
        level_bits = len(self.weights).bit_length() - 1 - _LEVEL_BITS
        sorted_ranks = ranks.take(sort_order)
        symbols = np.empty_like(ranks)
        symbols[sort_order] = np.searchsorted(self.symbol_starts, sorted_ranks, "right")
        keys = [_hash_contexts(ranks, offsets, context) for context in self.contexts]
        keys += [
            ~_hash_contexts(symbols, offsets, context)
            for context in self.symbol_contexts
        ]
        # The row index is the top bits of (key + class) * GOLDEN_RATIO. Precompute the key term, which all levels share.
        keys = np.array(
            [key.take(sort_order) * GOLDEN_RATIO for key in keys], np.uint64
        ).reshape(len(keys), len(ranks))
        for depth, level in enumerate(self.tree.descend(sorted_ranks)):
            if depth == 0:
                partition_offsets = level[-1] % (1 << _TOP_CLASS_BITS) << (
                    level_bits - _TOP_CLASS_BITS
                )
            hash_bits = level_bits - _TOP_CLASS_BITS if depth else level_bits
            for start in range(0, len(level[0]), _TOKENS_PER_BATCH):
                positions, classes, prior_indices, targets = (
                    column[start : start + _TOKENS_PER_BATCH] for column in level
                )
                hashes = keys.take(positions, axis=1)
                hashes += classes.view(np.uint64) * GOLDEN_RATIO
                hashes >>= np.uint64(64 - hash_bits)
                rows = hashes.view(np.int64)
                rows += (min(depth, (1 << _LEVEL_BITS) - 1) << level_bits) + (
                    partition_offsets.take(positions) if depth else 0
                )
                logits = self.tree.log_shares.take(prior_indices, axis=0)
                for row in rows:
                    logits += self.weights.take(row, axis=0)
                yield positions, rows, targets, logits


def compute_scaled_gradient(counts: np.ndarray) -> np.ndarray:
    """Compute the gradient from observed and expected counts, scaled by per-weight curvature as in iterative scaling."""
    observed, expected = counts
    return np.log1p((observed - expected) / (expected + _PSEUDO_COUNT))


def _hash_contexts(
    tokens: np.ndarray, offsets: np.ndarray, context: tuple[int, ...]
) -> np.ndarray:
    """Hash the tokens at the `context` distances before each token, padding with -1 before the start of a text."""
    key = np.zeros(len(tokens), np.uint64)
    for distance in context:
        lagged = np.roll(tokens, distance)
        lagged[
            segment_indices(offsets[:-1], np.minimum(np.diff(offsets), distance))
        ] = -1
        lagged += distance << 40
        key *= GOLDEN_RATIO
        key += lagged.view(np.uint64)
    return mix_hash64(key)
