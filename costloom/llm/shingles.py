"""Encode word shingles as 64-bit tokens and build prefix filters under several global orderings.

Every ordering puts shingles with a high document frequency last. The primary ordering breaks ties
in favor of long shingles, which rarely match by chance; each additional ordering uses a different
random tie-break. From the high bits down, a token packs its frequency class, length and hash, so
sorting tokens gives the primary ordering.

In a set's *bitmap*, each token flips the bit indexed by its hash (Sandes et al., 2020). Shared
tokens cancel, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
symmetric difference. Widths are powers of two, and XOR-folding a bitmap gives the bitmap of a
smaller width. The ``outline`` field holds the minimum-width bitmap.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from costloom.llm.arrays import (
    TokenizedTexts,
    hash_texts,
    factorize,
    to_list_array,
    sizes_to_offsets,
    positions_within_groups,
    mark_run_starts,
    splitmix64,
    chunk_by_bytes,
    split_words,
    to_struct_array,
)

_CLASS_BITS = 5
_LENGTH_BITS = 6
_HASH_BITS = 64 - _CLASS_BITS - _LENGTH_BITS

# Width of ``outline`` in 64-bit words, which is also the minimum bitmap width.
SIGNATURE_WORDS = 16
# Bitmap bits allocated per token by which a set may differ from a matching set.
_BITS_PER_DIFFERENCE = 16


def frequency_classes(tokens: np.ndarray, log_counts: np.ndarray) -> np.ndarray:
    """Build a lookup table from a token's low bits to its log count, or 0 for unlisted tokens.

    Tokens that collide on a slot share its class, which changes the orderings but keeps them
    globally consistent.
    """
    classes = np.zeros(16 << len(tokens).bit_length(), np.uint8)
    levels = np.minimum(log_counts, 2**_CLASS_BITS - 1).astype(np.uint8)
    np.maximum.at(classes, tokens & (len(classes) - 1), levels)
    return classes


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of ``width``-word shingles for Jaccard matching at ``threshold``."""

    width: int
    threshold: Fraction

    def hashes(self, texts: pa.Array) -> np.ndarray:
        """Return a uniform hash of each token in each set, preserving the token's low 32 bits."""
        zero_classes = np.zeros(1, np.uint8)
        tokens = np.concatenate(
            [
                self._sets(chunk, zero_classes)[0]
                for chunk in chunk_by_bytes(texts, 1 << 20)
            ]
        )
        return tokens >> (_HASH_BITS - 32) << 32 | tokens & 0xFFFFFFFF

    def signatures(self, texts: pa.Array, classes: np.ndarray) -> pa.StructArray:
        """Return each set's 128-bit ``digest``, ``size`` and ``prefix`` under the primary ordering.

        The prefix is extended so that it shares at least ``min_shared`` tokens with the prefix of
        any matching set.
        """
        tokens, sizes = self._sets(texts, classes)
        digests = map(
            xxhash.xxh3_128_digest, np.split(tokens, sizes_to_offsets(sizes)[1:-1])
        )
        return to_struct_array(
            digest=pa.array(digests, pa.binary()),
            size=sizes,
            min_shared=self._hits(self._least_overlap(sizes)),
            prefix=self._prefixes(tokens.view(np.int64), sizes, self._hits(sizes)),
        )

    def filters(
        self, texts: pa.Array, classes: np.ndarray, n_orderings: int
    ) -> pa.StructArray:
        """Return each set's ``outline``, ``bitmap`` and ``prefixes`` under additional orderings.

        There are ``n_orderings`` prefixes per set, each extended like the primary prefix.
        """
        tokens, sizes = self._sets(texts, classes)
        class_bits = tokens >> (64 - _CLASS_BITS) << (64 - _CLASS_BITS)
        prefixes = []
        for seed in range(n_orderings):
            ranks = _sort_within_groups(
                class_bits | (splitmix64(tokens, seed) >> _CLASS_BITS), sizes
            )
            prefixes.append(
                self._prefixes(ranks.view(np.int64), sizes, self._hits(sizes))
            )
        by_text = np.arange(n_orderings * len(texts)).reshape(n_orderings, -1).T.ravel()
        bitmap_words = sizes * float(1 / self.threshold - 1) * _BITS_PER_DIFFERENCE / 64
        widths = 1 << np.ceil(
            np.log2(np.maximum(bitmap_words, SIGNATURE_WORDS))
        ).astype(np.int64)
        return to_struct_array(
            outline=_build_bitmaps(tokens, sizes, np.full(len(texts), SIGNATURE_WORDS)),
            bitmap=_build_bitmaps(tokens, sizes, widths),
            prefixes=to_list_array(
                pa.concat_arrays(prefixes).take(by_text),
                np.full(len(texts), n_orderings),
            ),
        )

    def overlaps(self, left: pa.Array, right: pa.Array) -> pa.StructArray:
        """Compute exact intersection and union sizes for text pairs, using words, not hashes."""
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self._exact_sets(texts.dictionary)
        pairs = texts.indices.to_numpy().reshape(2, -1)
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True) for a, b in pairs.T
        )
        n_common = np.fromiter(map(len, intersections), np.int64)
        n_total = np.fromiter(map(len, sets), np.int64)[pairs].sum(axis=0)
        return to_struct_array(n_common=n_common, n_union=n_total - n_common)

    def _exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's set of shingle ids, with one id per distinct shingle in ``texts``."""
        words, positions, is_shingle_start = self._laid_out(texts)
        ids = np.full(len(positions) + (len(texts) + 1) * self.width, -1, np.int32)
        ids[positions] = words.ids
        shingles = factorize(
            sliding_window_view(ids, self.width)[positions[is_shingle_start]]
        ).copy()
        shingles, sizes = _distinct_per_row(
            shingles, words.rows[is_shingle_start], len(texts)
        )
        return np.split(shingles, sizes_to_offsets(sizes)[1:-1])

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _hits(self, sizes: np.ndarray) -> np.ndarray:
        """Return the required prefix overlap, set above what one or two shared lines would give."""
        return np.minimum(5 + sizes // 40, self._least_overlap(sizes))

    def _prefixes(
        self, sorted_tokens: np.ndarray, sizes: np.ndarray, hits: np.ndarray | int = 1
    ) -> pa.ListArray:
        """Return each set's prefix: as many tokens as a matching set can lack, plus ``hits``."""
        lengths = np.minimum(sizes - self._least_overlap(sizes) + hits, sizes)
        return to_list_array(
            sorted_tokens[positions_within_groups(sizes) < np.repeat(lengths, sizes)],
            lengths,
        )

    def _sets(
        self, texts: pa.Array, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct tokens, concatenated, and the count per text."""
        tokens, rows = self._tokens(texts)
        slots = tokens.view(np.int64) & (len(classes) - 1)
        tokens |= classes[slots].astype(np.uint64) << (64 - _CLASS_BITS)
        return _distinct_per_row(tokens, rows, len(texts))

    def _laid_out(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the words, their positions in a padded flat array, and a mask of shingle starts.

        Padding after each text lets a text with too few words form a single, shorter shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        ends = np.cumsum(np.bincount(words.rows))[words.rows]
        indices = np.arange(len(words.ids))
        is_shingle_start = (indices + self.width <= ends) | mark_run_starts(words.rows)
        return words, indices + words.rows * self.width, is_shingle_start

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's token, without its frequency class, and its text's row index."""
        words, positions, is_shingle_start = self._laid_out(texts)
        padded_size = len(words.ids) + len(texts) * self.width
        word_hashes, word_lengths = np.zeros((2, padded_size + self.width), np.uint64)
        word_hashes[positions] = hash_texts(words.distinct)[words.ids]
        word_lengths[positions] = pc.binary_length(words.distinct).to_numpy()[words.ids]

        shingle_hashes, shingle_lengths = np.zeros((2, padded_size), np.uint64)
        for offset, weight in enumerate(splitmix64(np.arange(self.width)) | 1):
            shingle_hashes += word_hashes[offset : offset + padded_size] * weight
            shingle_lengths += word_lengths[offset : offset + padded_size]
        max_length = 2**_LENGTH_BITS - 1
        tokens = (
            max_length - np.minimum(shingle_lengths, max_length)
        ) << _HASH_BITS | shingle_hashes >> (64 - _HASH_BITS)
        return tokens[positions[is_shingle_start]], words.rows[is_shingle_start]


def _build_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> pa.ListArray:
    """Build each set's XOR bitmap, with ``widths`` given in 64-bit words."""
    bits = tokens.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    offsets = sizes_to_offsets(widths)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words, np.repeat(offsets[:-1], sizes) + (bits >> 6), 1 << (bits & 63)
    )
    return to_list_array(words, widths)


def _distinct_per_row(
    values: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's sorted distinct values, concatenated, and the count per row."""
    is_first = mark_run_starts(_sort_within_groups(values, np.bincount(rows)), rows)
    return values[is_first], np.bincount(rows[is_first], minlength=n_rows)


def _sort_within_groups(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort each consecutive group of the given sizes in place."""
    offsets = sizes_to_offsets(sizes).tolist()
    for begin, end in zip(offsets, offsets[1:]):
        values[begin:end].sort()
    return values
