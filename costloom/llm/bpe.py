"""Byte-level BPE encoding and decoding using Spark higher-order functions.

Texts are split into words by ``SPLIT_PATTERN``, then split again between any two bytes that are
never adjacent in a vocabulary token, since no merge can cross that boundary. The most frequent
words in the corpus are encoded once and broadcast as a cache. Cache misses are encoded inline by
the same expression, so texts are never shuffled. Python only does pre-tokenization and lookups.
"""

import base64
import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    length,
    lit,
    raise_error,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from costloom.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    pack_texts,
    chunk_by_bytes,
    to_struct_array,
)
from costloom.llm.steps import (
    BATCH_BYTES,
    compact_partitions,
    let,
    limit_arrow_batch_size,
    select_most_frequent,
    apply_text_udf,
    restore_input_columns,
    workspace,
    nest_input_columns,
)

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_BROADCAST_WORD_BYTES = 48
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
_SHORT_WORD_THRESHOLD = 64
_BULK_MERGE_THRESHOLD = 16
_NUM_BUCKETS = 12_007
_ID_BITS = 21
_NO_ID = (1 << _ID_BITS) - 1
_MAX_PRINTED_FIELDS = 12

# Converts an array of packed pairs to links by adding each pair's merge rank.
_Ranker = Callable[[Column], Column]


class Vocabulary:
    """Mapping of byte tokens to ranks. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        if not all(0 <= rank < _NO_ID for rank in ranks.values()):
            raise ValueError(f"ranks must be from 0 to {_NO_ID - 1}")
        self.ranks = dict(ranks)

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Self:
        """Load a file of ``<base64 token> <rank>`` lines from ``folder`` or ``TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.rpartition(b" ") for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty binary word as token ids.

        The accumulator holds one *link* per token: a long that packs, from high to low bits, the
        merge rank of the token and its successor, the successor's id, and the token's own id. The
        minimum link is therefore the next merge. The array starts with a sentinel that never merges.
        """
        byte_ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<long>"
        )

        def encode_bytes(word_bytes: Column, rank_map: Column) -> Column:
            def to_link(pair: Column) -> Column:
                rank = try_element_at(
                    get(rank_map, (pair % _NUM_BUCKETS).cast("int")), pair
                )
                return shiftleft(coalesce(rank, lit(_NO_ID)), 2 * _ID_BITS).bitwiseOR(
                    pair
                )

            def rank_pairs(pairs: Column) -> Column:
                return transform(pairs, to_link)

            single_bytes = split(F.decode(word_bytes, "ISO-8859-1"), "")
            ids = transform(single_bytes, lambda byte: get(byte_ids, F.ascii(byte)))
            merged = _merge_all(
                rank_pairs(let(ids, _adjacent_pairs)), length(word_bytes), rank_pairs
            )
            return F.slice(merged, 2, length(word_bytes)).cast("array<int>")

        return _with_constant(word, self._rank_map, encode_bytes)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. Null input returns null; unknown ids raise."""
        tokens_by_id = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_id[rank] = base64.b64encode(token).decode()
        unknown_id_error = raise_error("an id is not in the vocabulary")

        def lookup_tokens(token_ids: Column, tokens: Column) -> Column:
            return transform(
                token_ids,
                lambda token_id: coalesce(get(tokens, token_id), unknown_id_error),
            )

        # Spark concatenates strings bytewise, so tokens with partial UTF-8 characters are preserved.
        token_strings = _large_literal(tokens_by_id, "array<binary>").cast(
            "array<string>"
        )
        return array_join(_with_constant(ids, token_strings, lookup_tokens), "").cast(
            "binary"
        )

    @cached_property
    def neighbors(self) -> np.ndarray:
        """Byte adjacency matrix: ``[a, b]`` is true if ``b`` directly follows ``a`` in any token."""
        adjacency = np.zeros((256, 256), bool)
        for token in self.ranks:
            for pair in pairwise(token):
                adjacency[pair] = True
        return adjacency

    @cached_property
    def _rank_map(self) -> Column:
        """Lookup table from each mergeable pair of token ids to its merge rank.

        Spark map lookups are linear scans, so the map is split into small hash buckets.
        """
        buckets = [{} for _ in range(_NUM_BUCKETS)]
        for token, rank in self.ranks.items():
            if len(parts := self._halves(token)) == 2:
                pair = self.ranks[parts[1]] << _ID_BITS | self.ranks[parts[0]]
                buckets[pair % _NUM_BUCKETS][pair] = rank
        return _large_literal(buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )

    def _halves(self, token: bytes) -> list[bytes]:
        """Return the two parts that merge into ``token``, or more if no merge produces it.

        A token's bytes merge in the same order regardless of context, so the pair is unique.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, _NO_ID) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_ID:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as one JSON string that the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _with_constant(
    value: Column, constant: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``body(value, constant)`` while keeping a large literal out of the query plan string.

    Spark prints literals in full and retains the plan string of every executed query. It prints
    only the first few fields of a struct, so the literal is placed after padding fields.
    """
    padding = (lit(0).alias(f"blank_{i}") for i in range(_MAX_PRINTED_FIELDS))
    wrapper = struct(value.alias("value"), *padding, constant.alias("constant"))
    return let(
        wrapper,
        lambda fields: let(
            fields["constant"], lambda literal: body(fields["value"], literal)
        ),
    )


def _get_token_id(link: Column) -> Column:
    return link.bitwiseAND(_NO_ID)


def _get_next_token_id(link: Column) -> Column:
    return _get_token_id(shiftright(link, _ID_BITS))


def _get_merge_rank(link: Column) -> Column:
    return shiftright(link, 2 * _ID_BITS)


def _pack_pair(token_id: Column, next_token_id: Column) -> Column:
    return shiftleft(next_token_id, _ID_BITS).bitwiseOR(token_id)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays without ``concat``, which is slow inside higher-order functions."""
    return flatten(array(*arrays))


def _adjacent_pairs(ids: Column) -> Column:
    """Pack each token id with its successor, prepending a start-of-word sentinel pair."""
    sentinel = lit(_NO_ID)
    padded_ids = _concat_arrays(array(sentinel), ids)
    return transform(
        padded_ids,
        lambda token_id, i: _pack_pair(token_id, coalesce(get(ids, i), sentinel)),
    )


def _merge_all(links: Column, max_steps: Column, rank_pairs: _Ranker) -> Column:
    """Apply ``_merge_step`` until the links become plain token ids, within ``max_steps`` steps.

    ``aggregate`` cannot exit early and copies its accumulator at every step. Nesting two folds
    lets a fully merged word skip the remaining inner folds entirely.
    """

    def fold(
        iterations: Column, initial: Column, step: Callable[[Column], Column]
    ) -> Column:
        return aggregate(
            iterations,
            initial,
            lambda acc, _: when(get(acc, 0) == _NO_ID, acc).otherwise(step(acc)),
        )

    def nested_fold(iterations: Column) -> Column:
        return fold(
            iterations,
            links,
            lambda initial: fold(
                iterations, initial, lambda acc: _merge_step(acc, rank_pairs)
            ),
        )

    return let(array_repeat(lit(0), ceil(sqrt(max_steps)).cast("int")), nested_fold)


def _merge_step(links: Column, rank_pairs: _Ranker) -> Column:
    """Merge the first occurrence of the lowest-ranked pair, or all if a long word has many.

    Both strategies produce the same final ids. A single merge re-ranks only the two adjacent
    pairs, while a bulk merge collapses a long run of one character in a few steps. When no
    mergeable pair remains, the links are unpacked to plain token ids.
    """

    def merge_lowest_rank(min_link: Column) -> Column:
        merged_id = _get_merge_rank(min_link)

        def merge_one(prev_index: Column) -> Column:
            prev_id = _get_token_id(get(links, prev_index))
            next_id = _get_next_token_id(get(links, prev_index + 2))
            new_links = rank_pairs(
                array(_pack_pair(prev_id, merged_id), _pack_pair(merged_id, next_id))
            )
            return _concat_arrays(
                F.slice(links, 1, prev_index),
                new_links,
                F.slice(links, prev_index + 4, size(links)),
            )

        def merge_marked(link: Column, marker: Column) -> Column:
            return when(marker == "-", _get_token_id(link)).when(
                marker == "[", merged_id
            )

        # When two pairs overlap, the left one consumes the shared token.
        match_flags = transform(
            links, lambda link: when(link == min_link, "x").otherwise("-")
        )
        markers = split(regexp_replace(array_join(match_flags, ""), "x.", "[]"), "")
        bulk_merged_ids = F.filter(
            zip_with(links, markers, merge_marked), lambda token_id: token_id != _NO_ID
        )
        index_before_match = array_position(links, min_link).cast("int") - 2
        num_matches = size(links) - size(array_remove(links, min_link))
        use_single_merge = (size(links) <= _SHORT_WORD_THRESHOLD) | (
            num_matches <= _BULK_MERGE_THRESHOLD
        )
        return (
            when(merged_id == _NO_ID, transform(links, _get_token_id))
            .when(use_single_merge, let(index_before_match, merge_one))
            .otherwise(rank_pairs(let(bulk_merged_ids, _adjacent_pairs)))
        )

    return let(array_min(links), merge_lowest_rank)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    shared_words: int = 1 << 20,
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each text, without special tokens.

    At most ``shared_words`` words of up to 48 bytes are broadcast; this does not affect the output.
    Null or empty texts produce no ids. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. An existing ``token_ids`` column is overwritten. Texts and
    words are never truncated; an unsplittable span takes one pass per distinct merge.
    """
    spark = docs.sparkSession
    adjacency = vocabulary.neighbors
    limit_arrow_batch_size(spark)
    texts = nest_input_columns(docs, text=text_col)
    with workspace(spark, "bpe") as materialize:
        word_counts = (
            texts.select("text")
            .mapInArrow(
                lambda batches: _count_words(batches, adjacency),
                "word binary, count long",
            )
            .where(length("word") <= _MAX_BROADCAST_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
        )
        frequent_words = select_most_frequent(
            materialize(compact_partitions(word_counts)), shared_words
        )
        encoded_word = vocabulary.encode_word(col("word")).alias("ids")
        cache_rows = (
            frequent_words.select("word", encoded_word)
            .mapInArrow(_compress_batches, "part binary")
            .collect()
        )
    broadcast_cache = spark.sparkContext.broadcast([row.part for row in cache_rows])

    cached_runs = apply_text_udf(
        lambda chunk: _encode_from_cache(chunk, adjacency, broadcast_cache.value),
        "text",
        "array<struct<ids: array<int>, next_word: binary>>",
        BATCH_BYTES,
    )

    def encode_run(run: Column) -> Column:
        id_arrays = array(run["ids"], vocabulary.encode_word(run["next_word"]))
        return when(run["next_word"].isNull(), array(run["ids"])).otherwise(id_arrays)

    token_ids = flatten(flatten(transform("runs", encode_run)))
    encoded = texts.withColumn("runs", cached_runs).withColumn("token_ids", token_ids)
    return restore_input_columns(encoded, "token_ids")


def _pretokenize(texts: pa.Array, adjacency: np.ndarray) -> TokenizedTexts:
    """Split texts by ``SPLIT_PATTERN``, then between byte pairs not set in ``adjacency``.

    A match always starts at a space next to a visible ASCII character, and at an ASCII non-letter
    that follows an ASCII letter. Texts are split at these positions first. Most resulting chunks
    are a single plain word, and the full regex runs once per distinct remaining chunk.
    """
    data, offsets = pack_texts(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_letter = np.pad((data | 0x20) - ord("a") < 26, 1)
    ends_letter_run = is_letter[:-2] & ~is_letter[1:-1] & (data < 0x80)
    is_chunk_start = np.append(
        ends_letter_run | (data == 0x20) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()

    distinct_chunks = chunks.dictionary
    is_plain = pc.match_substring_regex(distinct_chunks, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    find_all = regex.compile(SPLIT_PATTERN).findall
    plain_words = distinct_chunks.filter(is_plain)
    complex_chunks = distinct_chunks.filter(~is_plain)
    matches = [
        find_all(chunk.decode(errors="replace")) for chunk in as_bytes(complex_chunks)
    ]
    matched_words = pa.array(list(chain.from_iterable(matches)), pa.binary())
    data, match_offsets = pack_texts(
        pa.concat_arrays([plain_words.cast(pa.binary()), matched_words])
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~adjacency[data[:-1], data[1:]]
    is_boundary[match_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, np.diff(word_offsets)).dictionary_encode()

    sizes = np.append(np.ones(is_plain.sum(), int), np.fromiter(map(len, matches), int))
    sizes = np.diff(
        np.searchsorted(word_offsets, match_offsets[sizes_to_offsets(sizes)])
    )
    chunk_positions = (
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )
    chunk_word_ids = (
        to_list_array(words.indices, sizes).take(chunk_positions).take(chunks.indices)
    )
    words_per_text = np.diff(
        chunk_word_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)]
    )
    row_indices = np.repeat(np.arange(len(texts)), words_per_text)
    return TokenizedTexts(
        words.dictionary, chunk_word_ids.flatten().to_numpy(), row_indices
    )


def _count_words(
    batches: Iterable[pa.RecordBatch], adjacency: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in (
            _pretokenize(chunk, adjacency)
            for chunk in chunk_by_bytes(batch["text"], BATCH_BYTES)
        ):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.ids)}
            )


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one compressed binary value to reduce the broadcast size."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _WORD_CACHE_SCHEMA, options=options) as writer:
            writer.write(batch.cast(_WORD_CACHE_SCHEMA))
        yield pa.record_batch({"part": [sink.getvalue().to_pybytes()]})


def _find_cached_words(
    words: pa.Array, compressed_cache: Sequence[bytes]
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the indices and token ids of the words found in the cache."""
    batches = (pa.ipc.open_stream(part).read_next_batch() for part in compressed_cache)
    cache = pa.Table.from_batches(batches, _WORD_CACHE_SCHEMA)
    indices = pc.index_in(cache["word"], words)
    return (
        indices.drop_null().to_numpy(),
        cache["ids"].filter(indices.is_valid()).combine_chunks(),
    )


def _encode_from_cache(
    texts: pa.Array, adjacency: np.ndarray, compressed_cache: Sequence[bytes]
) -> pa.ListArray:
    """Encode texts as runs of cached ``ids``, each up to an uncached ``next_word`` or end of text."""
    words = _pretokenize(texts, adjacency)
    hit_indices, cached_ids = _find_cached_words(words.distinct, compressed_cache)
    cache_indices = np.full(len(words.distinct), -1)
    cache_indices[hit_indices] = np.arange(len(hit_indices))
    encoded = cached_ids.take(pa.array(cache_indices, mask=cache_indices < 0)).take(
        words.ids
    )

    miss_positions = np.flatnonzero(cache_indices[words.ids] < 0)
    runs_per_text = np.bincount(words.rows[miss_positions], minlength=len(texts)) + 1
    is_last_run = np.zeros(runs_per_text.sum(), bool)
    is_last_run[sizes_to_offsets(runs_per_text)[1:] - 1] = True
    run_ends, next_word_ids = np.zeros((2, len(is_last_run)), np.int64)
    run_ends[is_last_run] = np.cumsum(np.bincount(words.rows, minlength=len(texts)))
    run_ends[~is_last_run], next_word_ids[~is_last_run] = (
        miss_positions,
        words.ids[miss_positions],
    )
    ids = to_list_array(
        encoded.flatten(), np.diff(encoded.offsets.to_numpy()[run_ends], prepend=0)
    )
    next_word = words.distinct.take(pa.array(next_word_ids, mask=is_last_run))
    return to_list_array(to_struct_array(ids=ids, next_word=next_word), runs_per_text)
