"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between sentences and landmarks.

A *sequence* is a suffix of a sentence that begins at the start of a word. Two sequences are similar
if they have the same first character and continue with common characters in the same order,
contiguous or not. Spaces are ordinary characters, so subsequences can cross word boundaries.
Subsequences of every length count: each additional match multiplies the weight by ``GAIN``, and
each skipped character by ``DECAY``. An insertion therefore lowers the kernel value slightly, and a
deletion substantially.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import log
from typing import NamedTuple, Self

import numpy as np

from costloom.llm.arrays import sizes_to_offsets

GAIN = 12.0
DECAY = 0.6
# Longer landmarks could overflow single precision.
MAX_LANDMARK_LENGTH = 16

# Truncate the recursion once skipped characters have decayed a weight to 0.0001 of its value.
_MAX_SKIPS = round(log(1e-4, DECAY))
_STATE_BATCH_SIZE = 1 << 16
_NO_CODE_POINT = 2**32 - 1


class CodePointSequences(NamedTuple):
    """Non-empty code point sequences, where sequence i is ``letters[starts[i]:stops[i]]``."""

    letters: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Encode each text as one sequence."""
        offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        return cls(code_points, offsets[:-1], offsets[1:])

    def take(self, indices: np.ndarray) -> Self:
        """Select the sequences at ``indices``."""
        return type(self)(self.letters, self.starts[indices], self.stops[indices])


class Landmarks:
    """Short reference sequences that the kernel is evaluated against."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.texts = list(texts)
        by_first_char = defaultdict(dict)
        for column, text in enumerate(texts):
            by_first_char[ord(text[0])][column] = text
        self._tries = {
            first_char: _Trie(group) for first_char, group in by_first_char.items()
        }

    def kernel(self, sequences: CodePointSequences) -> np.ndarray:
        """Compute the kernel matrix, with one row per sequence and one column per landmark."""
        return self.weighted_sums(sequences, np.eye(len(self.texts)))

    def weighted_sums(
        self, sequences: CodePointSequences, coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``kernel(sequences) @ coefficients`` without materializing the kernel matrix."""
        coefs = np.atleast_2d(coefficients.T)
        sums = np.zeros((len(sequences.starts), len(coefs)))
        first_chars = sequences.letters[sequences.starts]
        for first_char, trie in self._tries.items():
            rows = np.flatnonzero(first_chars == first_char)
            lengths = np.minimum(
                sequences.stops[rows] - sequences.starts[rows], trie.reach
            )
            order = np.argsort(lengths.astype(np.uint8), kind="stable")
            active = np.flatnonzero(coefs[:, trie.columns].any(axis=1))
            trie_coefs = coefs[np.ix_(active, trie.columns)]
            batch_size = _STATE_BATCH_SIZE // len(trie.letters) + 1
            for batch in np.split(order, range(0, len(order), batch_size))[1:]:
                starts = sequences.starts[rows[batch]]
                batch_sums = trie.recurse(
                    sequences.letters, starts, lengths[batch], trie_coefs
                )
                sums[np.ix_(rows[batch], active)] = batch_sums
        return sums.reshape(len(sums), *coefficients.shape[1:])


class _Trie:
    """A trie of landmarks with the same first character, sharing kernel work across prefixes.

    Each node's state is the weight of the common subsequences that its character can extend. A
    match adds that weight to the node's descendants and to the totals of their landmarks. Decay
    depends only on where a subsequence ends, so it is applied only to the totals.
    """

    def __init__(self, texts: Mapping[int, str]) -> None:
        prefixes = {
            text[:size] for text in texts.values() for size in range(1, len(text) + 1)
        }
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        depths = np.array([len(node) - 1 for node in nodes])
        self.columns = list(texts)
        self.reach = depths[-1] + _MAX_SKIPS
        self.letters = np.array(
            [_NO_CODE_POINT, *(ord(node[-1]) for node in nodes[1:])], np.uint32
        )
        self.levels = [
            (
                slice(begin, end),
                np.array([nodes.index(node[:-1]) for node in nodes[begin:end]]),
            )
            for begin, end in pairwise(sizes_to_offsets(np.bincount(depths))[2:])
        ]
        is_prefix = [
            [text.startswith(node) for node in nodes] for text in texts.values()
        ]
        self.to_totals = is_prefix * DECAY**depths

    def recurse(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        coefs: np.ndarray,
    ) -> np.ndarray:
        """Compute weighted kernel sums for a batch of sequences, one position at a time."""
        positions = np.arange(1, lengths.max())
        chars = code_points.take(starts[:, None] + positions, mode="clip") * (
            positions < lengths[:, None]
        )
        alphabet, char_ids = np.unique(self.letters, return_inverse=True)
        weights = np.ones((len(self.letters), len(starts)), np.float32)
        to_totals = (coefs @ self.to_totals).astype(np.float32)
        totals = np.repeat(coefs.sum(axis=1, keepdims=True), len(starts), axis=1)
        for position, row in zip(positions, np.ascontiguousarray(chars.T)):
            matched = ((row == alphabet[:, None]) * np.float32(GAIN / DECAY**2)).take(
                char_ids, 0
            )
            matched *= weights
            totals += to_totals @ matched * DECAY**position
            for nodes, parents in self.levels:
                parent_matches = matched.take(parents, axis=0)
                weights[nodes] += parent_matches
                matched[nodes] += parent_matches
        return totals.T
