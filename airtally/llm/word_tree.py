"""Hierarchical word classes for a vocabulary of any size, with one leaf per word.

Words are identified by rank and grouped into runs of equal count. A class is a range of ranks, split into subranges of
roughly equal probability mass, so frequent words are near the root. Within a run the split points depend only on the
class size, so classes of equal size share one shape. Memory therefore scales with the number of runs, not of words.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from airtally.llm.arrays import lengths_to_offsets

_LEAF = -1


@dataclass(frozen=True)
class WordTree:
    """Arrays indexed by (shape, branch): start offset within the class, log share of its mass, and child shape."""

    starts: np.ndarray
    log_shares: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray, run_lengths: np.ndarray, width: int) -> Self:
        """Build a tree with branching factor `width`, where run i has `run_lengths[i]` words of mass `masses[i]`."""
        run_offsets = lengths_to_offsets(run_lengths).astype(float)
        cumulative_mass = np.append(0.0, np.cumsum(masses * run_lengths))
        classes = [(0, int(run_offsets[-1]))]
        shape_cache = {}
        starts = array("q")
        log_shares = array("f")
        shapes = array("i")

        def get_or_create_shape(start: int, stop: int) -> int:
            if stop - start <= 1:
                return _LEAF
            in_one_run = stop <= run_offsets[run_offsets.searchsorted(start, "right")]
            shape = shape_cache.setdefault(
                stop - start if in_one_run else (start, stop), len(classes)
            )
            if shape == len(classes):
                classes.append((start, stop))
            return shape

        for start, stop in classes:
            if stop - start <= width:
                splits = [min(start + branch, stop) for branch in range(width + 1)]
            else:
                splits = _split_by_equal_mass(
                    start, stop, width, run_offsets, cumulative_mass
                )
            branch_masses = np.diff(np.interp(splits, run_offsets, cumulative_mass))
            log_probs = np.log(
                branch_masses / branch_masses.sum(),
                out=np.full(width, -np.inf),
                where=branch_masses > 0,
            ).astype(np.float32)
            starts.extend(split - start for split in splits[:-1])
            log_shares.frombytes(log_probs.tobytes())
            shapes.extend(get_or_create_shape(*bounds) for bounds in pairwise(splits))
        return cls(
            *(
                np.asarray(column).reshape(-1, width)
                for column in (starts, log_shares, shapes)
            )
        )

    def descend(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each level, yield the indices of the ascending `ranks` that reach it, with class id, shape and branch."""
        first_indices = np.flatnonzero(np.diff(ranks, prepend=-1))
        unique_ranks, counts = ranks[first_indices], np.diff(
            first_indices, append=len(ranks)
        )
        indices, (class_start, shape) = np.arange(len(ranks)), np.zeros(
            (2, len(unique_ranks)), np.int64
        )
        while len(indices):
            row_offset = shape * self.starts.shape[1]
            cell = self._cells(row_offset, unique_ranks - class_start)
            yield indices, *np.stack(
                [class_start * len(self.starts) + shape, shape, cell - row_offset], 1
            ).repeat(counts, 0).T
            class_start, shape = class_start + self.starts.take(cell), self.shapes.take(
                cell
            ).astype(np.int64)
            is_internal = shape != _LEAF
            indices = indices[is_internal.repeat(counts)]
            unique_ranks, counts, class_start, shape = (
                column[is_internal]
                for column in (unique_ranks, counts, class_start, shape)
            )

    def _cells(self, row_offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Binary search the `starts` rows at flat `row_offsets` for the branch containing each class-relative rank."""
        cells = row_offsets.copy()
        remaining = self.starts.shape[1]
        while half := remaining // 2:
            cells += (self.starts.take(cells + half) <= ranks) * half
            remaining -= half
        return cells


def _split_by_equal_mass(
    start: int,
    stop: int,
    width: int,
    run_offsets: np.ndarray,
    cumulative_mass: np.ndarray,
) -> list[int]:
    """Return split points that give each branch an equal share of the remaining mass and at least one word."""
    runs = slice(
        run_offsets.searchsorted(start, "right") - 1, run_offsets.searchsorted(stop) + 1
    )
    run_offsets = run_offsets[runs]
    cumulative_mass = cumulative_mass[runs]
    splits = [start]
    for remaining in range(width, 1, -1):
        start_mass, end_mass = np.interp(
            [splits[-1], stop], run_offsets, cumulative_mass
        )
        split = round(
            np.interp(
                start_mass + (end_mass - start_mass) / remaining,
                cumulative_mass,
                run_offsets,
            )
        )
        splits.append(min(max(split, splits[-1] + 1), stop - remaining + 1))
    return [*splits, stop]
