"""NumPy and Arrow helpers for code that runs on the executors."""

import io
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word i is ``distinct[ids[i]]``, from row ``rows[i]``."""

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    row_ids = pc.list_parent_indices(word_lists).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], row_ids[is_word]
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def build_ngrams(
    words: TokenizedTexts, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build space-separated n-grams of ``sizes[i]`` words beginning at word ``starts[i]``."""
    all_words = to_list_array(
        words.distinct.cast(pa.binary()).take(words.ids), [len(words.ids)]
    )
    joined_bytes = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = sizes_to_offsets(
        pc.binary_length(words.distinct).to_numpy()[words.ids] + 1
    )
    byte_starts = offsets[starts]
    byte_ends = np.maximum(offsets[starts + sizes] - 1, 0)
    ngrams = [
        joined_bytes[start:end]
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    return pa.array(ngrams, pa.binary()).view(pa.string())


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in the output of ``pack_texts``."""
    is_non_whitespace = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(True, ~is_non_whitespace)
    is_boundary[offsets] = True
    return np.flatnonzero(is_non_whitespace & is_boundary[:-1])


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array into chunks, each smaller than ``max_bytes`` excluding its last text."""
    starts = pack_texts(texts)[1][:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // max_bytes)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets (prefix sums), followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0, 1, ..., size - 1`` for all group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Split values or matrix rows into consecutive slices of the given sizes, packed as bytes."""
    values = np.ascontiguousarray(values)
    offsets = sizes_to_offsets(sizes) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def arrays_to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, including their shapes and dtypes, into a single binary value."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def arrays_from_bytes(payload: bytes) -> Iterator[np.ndarray]:
    """Deserialize arrays written by ``arrays_to_bytes``."""
    stream = io.BytesIO(payload)
    while stream.tell() < len(payload):
        yield np.load(stream)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values or matrix rows as integer codes, assigned in order of first occurrence."""
    if values.ndim == 1:
        items = pa.array(values)
    else:
        row_type = pa.binary(values.shape[1] * values.itemsize)
        items = pa.Array.from_buffers(
            row_type, len(values), [None, pa.py_buffer(values.ravel())]
        )
    return items.dictionary_encode().indices.to_numpy()


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by ``factorize``."""
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a seeded, bijective hash of 64-bit integers (SplitMix64)."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans multiple batches."""
    pending_batches = []
    for batch in batches:
        group_starts = np.flatnonzero(
            mark_run_starts(*(batch[key].to_numpy() for key in keys))
        )
        if len(group_starts) > 1:
            yield pa.concat_batches(
                [*pending_batches, batch.slice(0, group_starts[-1])]
            )
            pending_batches = []
        if len(group_starts):
            pending_batches.append(batch.slice(group_starts[-1]))
    if pending_batches:
        yield pa.concat_batches(pending_batches)
