"""MinHash signatures, LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of a small bitmap. Samples shared by two sets cancel in the XOR of their bitmaps,
so its population count depends only on the samples that differ. This makes the estimate most precise for high
similarities.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np

from airtally.llm.arrays import mix_hash64

_ITEMS_PER_MATMUL = 1024


@dataclass(frozen=True)
class SketchDesign:
    """MinHash and odd sketch parameters for finding pairs with a Jaccard similarity of at least `threshold`.

    Banding and the sketch filter each have a false negative rate of at most `miss` for a pair exactly at the
    threshold, and a much lower rate for more similar pairs.
    """

    threshold: float
    samples: int = 256
    sketch_words: int = 16
    miss: float = 1.1e-6

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the most rows that keep the false negative rate within `miss`."""
        for rows_per_band in range(self.samples, 0, -1):
            if (1 - self.threshold**rows_per_band) ** (
                self.samples // rows_per_band
            ) <= self.miss:
                return self.samples // rows_per_band, rows_per_band
        raise ValueError(
            f"{self.samples} samples are too few for a threshold of {self.threshold}"
        )

    @property
    def bits(self) -> int:
        return 64 * self.sketch_words

    @cached_property
    def lowest_estimate(self) -> float:
        """Lower confidence bound on the estimate for a pair at the threshold, given sampling error and bit collisions."""
        rate = 4 * self.samples * (1 - self.threshold) / self.bits
        sampling_variance = (
            4
            * math.exp(-2 * rate)
            * self.samples
            * self.threshold
            * (1 - self.threshold)
        )
        collision_variance = self.bits / 4 * (1 - math.exp(-2 * rate) * (1 + 2 * rate))
        margin = NormalDist().inv_cdf(1 - self.miss / 10) * math.sqrt(
            sampling_variance + collision_variance
        )
        return float(self._similarity(self.bits / 2 * (1 - math.exp(-rate)) + margin))

    def min_hashes(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature for each set of well-mixed 64-bit items, salting each sample with its index."""
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = (mix_hash64(seeds).astype(np.uint32) | 1)[:, None]
        minima = np.full((len(sets), self.samples), np.iinfo(np.uint32).max, np.uint32)
        for set_minima, items in zip(minima, sets):
            items = items.astype(np.uint32) | 1
            for start in range(0, len(items), _ITEMS_PER_MATMUL):
                np.minimum(
                    set_minima,
                    (multipliers * items[start : start + _ITEMS_PER_MATMUL]).min(
                        axis=1
                    ),
                    out=set_minima,
                )
        return mix_hash64(minima + (seeds << np.uint64(32)))

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        num_bands, rows_per_band = self.banding
        return (
            min_hashes[:, : num_bands * rows_per_band]
            .reshape(-1, num_bands, rows_per_band)
            .sum(axis=2, dtype=np.uint64)
        )

    def sketches(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute the odd sketch (parity bitmap) of each MinHash signature, packed into 64-bit words."""
        bit_indices = (min_hashes % np.uint64(self.bits)).view(np.int64) + np.arange(
            len(min_hashes)
        )[:, None] * self.bits
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(min_hashes) * self.bits) & 1
        )
        return np.packbits(parities).view(np.uint64).reshape(-1, self.sketch_words)

    def estimates(
        self, sketch: np.ndarray, candidate_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between one set and each candidate from their sketches."""
        return self._similarity(
            np.bitwise_count(candidate_sketches ^ sketch).sum(axis=1)
        )

    def _similarity(self, hamming_distance: np.ndarray | float) -> np.ndarray:
        agreement = np.maximum(1 - 2 * hamming_distance / self.bits, 1 / self.bits)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(agreement), 0)
