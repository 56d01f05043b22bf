"""Fuzzy matching of lexicon terms by intersecting Levenshtein automata with a trie.

Each word gets a Wu-Manber bit-parallel automaton: one bitmask per edit distance, where bit j is set if the characters
read so far can be transformed into the word's first j characters. The automata of a batch of words traverse the trie
breadth-first, and a branch is pruned as soon as its automaton has no active state.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import to_code_points, lengths_to_offsets, segment_indices

# The automaton states of a word up to two characters longer than this must fit in 32 bits.
MAX_TERM_LENGTH = 28
MAX_EDIT_DISTANCE = 2

SUFFIX_WILDCARD = "*"

_MAX_CELLS_PER_TRAVERSAL = 1 << 18


class Lexicon:
    """A trie of terms, each with the maximum edit distance at which a word still matches it.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters. A term ending in `*` is a
    stem and matches any word with that prefix.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        if (
            not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms)
            or max(max_edits, default=0) > MAX_EDIT_DISTANCE
        ):
            raise ValueError(
                f"Terms have 1 to {MAX_TERM_LENGTH} letters and allow at most {MAX_EDIT_DISTANCE} edits"
            )
        is_stem = [term.endswith(SUFFIX_WILDCARD) for term in terms]
        terms = [term.removesuffix(SUFFIX_WILDCARD) for term in terms]
        self._most_edits = max(max_edits, default=0)
        self._shortest = min(
            (len(term) - edits for term, edits in zip(terms, max_edits)), default=1
        )
        self._longest = (
            MAX_TERM_LENGTH if any(is_stem) else max(map(len, terms), default=0)
        ) + self._most_edits
        self._alphabet = np.array(
            sorted({ord(char) for term in terms for char in term}), np.uint32
        )

        # Nodes are numbered in breadth-first order, so each node's children are contiguous.
        prefixes = {
            term[:length] for term in terms for length in range(len(term) + 1)
        } | {""}
        node_ids = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        parents = np.array(
            [node_ids[prefix[:-1]] for prefix in node_ids if prefix], np.int64
        )
        self._child_count = np.bincount(parents, minlength=len(node_ids))
        self._first_child = 1 + lengths_to_offsets(self._child_count)[:-1]
        self._letter = np.searchsorted(
            self._alphabet, [ord(prefix[-1:] or "\0") for prefix in node_ids]
        )
        # Term index and maximum edit distance of the whole word (row 0) and the stem (row 1) ending at each node.
        self._term, self._allowed = np.full((2, 2, len(node_ids)), -1)
        terminal_indices = list(map(int, is_stem)), [node_ids[term] for term in terms]
        self._term[terminal_indices], self._allowed[terminal_indices] = (
            range(len(terms)),
            max_edits,
        )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest matching term (-1 if none) and its edit distance.

        Ties go to the lowest term index.
        """
        term_indices = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            (lengths >= self._shortest) & (lengths <= self._longest)
        )
        batch_size = max(_MAX_CELLS_PER_TRAVERSAL // (len(self._alphabet) + 1), 1)
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            matches = self._descend(
                self._letter_masks(words.take(batch)), lengths[batch].astype(np.uint32)
            )
            word_idx, distance, term_idx = matches[:, np.lexsort(matches[::-1])]
            _, best = np.unique(word_idx, return_index=True)
            term_indices[batch[word_idx[best]]], distances[batch[word_idx[best]]] = (
                term_idx[best],
                distance[best],
            )
        return term_indices, distances

    def _letter_masks(self, words: pa.Array) -> np.ndarray:
        """Return a bitmask per word and alphabet character, with bit j + 1 set if it occurs at position j."""
        code_points, offsets = to_code_points(words)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        char_idx = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        bits = np.where(
            self._alphabet[char_idx] == code_points,
            2 << (np.arange(len(code_points)) - offsets[word_idx]),
            0,
        )
        masks = np.bincount(
            word_idx * len(self._alphabet) + char_idx,
            bits,
            len(words) * len(self._alphabet),
        )
        return masks.astype(np.uint32)

    def _descend(self, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Traverse the trie and return all matches as three rows: word indices, edit distances and term indices."""
        word_idx = np.arange(len(lengths))
        node_idx = np.zeros(len(lengths), np.int64)
        states = [
            np.full(len(lengths), (2 << edits) - 1, np.uint32)
            for edits in range(self._most_edits + 1)
        ]
        transpositions = [
            np.zeros(len(lengths), np.uint32) for _ in range(self._most_edits)
        ]
        final_bit = np.uint32(1) << lengths
        matches = [np.empty((3, 0), np.int64)]
        while len(word_idx):
            child_counts = self._child_count[node_idx]
            node_idx = segment_indices(self._first_child[node_idx], child_counts)
            word_idx = word_idx.repeat(child_counts)
            mask = masks[word_idx * len(self._alphabet) + self._letter[node_idx]]
            states, transpositions = _advance_states(
                *(
                    [row.repeat(child_counts) for row in rows]
                    for rows in (states, transpositions)
                ),
                mask,
            )

            active = np.flatnonzero(states[-1])
            word_idx = word_idx[active]
            node_idx = node_idx[active]
            states, transpositions = (
                [row[active] for row in rows] for rows in (states, transpositions)
            )
            for terms, max_edits, accept_mask in zip(
                self._term, self._allowed, (final_bit, 2 * final_bit - 1)
            ):
                terminals = np.flatnonzero(terms[node_idx] >= 0)
                for edits, state in enumerate(states):
                    accepted = terminals[
                        (max_edits[node_idx[terminals]] >= edits)
                        & (state[terminals] & accept_mask[word_idx[terminals]] > 0)
                    ]
                    matches.append(
                        np.stack(
                            [
                                word_idx[accepted],
                                np.full(len(accepted), edits),
                                terms[node_idx[accepted]],
                            ]
                        )
                    )
        return np.hstack(matches)


def _advance_states(
    states: list[np.ndarray], transpositions: list[np.ndarray], mask: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Advance the automata by one character.

    `transpositions` holds the pending states that have read the second of two swapped characters and expect the first.
    """
    next_states = [(states[0] << 1) & mask]
    for fewer_edits, same_edits, transposition in zip(
        states, states[1:], transpositions
    ):
        matched = (same_edits << 1) & mask
        transposed = transposition & (mask << 1)
        next_states.append(
            matched | transposed | fewer_edits | ((fewer_edits | next_states[-1]) << 1)
        )
    return next_states, [(fewer_edits << 2) & mask for fewer_edits in states[:-1]]
