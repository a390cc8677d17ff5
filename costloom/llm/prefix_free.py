"""Exact counts of frequent phrases in a corpus, using prefix-free parsing (Boucher et al., 2019).

A window of ``max_words - 1`` tokens is a *trigger* if its hash is divisible by ``chunk_words``. A
*chunk* runs from the start of one trigger to the end of the next, so adjacent chunks overlap by one
window and every phrase is fully contained in the chunk where it starts. A chunk owns the phrases
that start before its last window, so overlaps are not double-counted.

Chunking is content-defined, so a repeated passage is split the same way wherever it occurs. It is
stored once in the *dictionary* of distinct chunks, along with its frequency in the parse. Phrases
are counted over the dictionary only, weighted by those frequencies: first by hash to find
candidates that may be frequent, then exactly by their words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from costloom.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    first_occurrence_indices,
    hash_texts,
    factorize,
    sizes_to_offsets,
    pack_texts,
    positions_within_groups,
    splitmix64,
    split_words,
    build_ngrams,
)
from costloom.llm.steps import limit_arrow_batch_size
from costloom.llm.tally import (
    HashCounter,
    distribute_groups_round_robin,
    repartition_by_page,
)

# Phrases never span these characters. In a chunk, each run of them becomes one ``_BOUNDARY_TOKEN``.
_BOUNDARY_PATTERN = r"[.,;:!?\n-\r][.,;:!?\t-\r ]*"
_BOUNDARY_TOKEN = "."
_BYTES_PER_PHRASE_START = 9


@dataclass(frozen=True)
class PhraseCounter:
    """Counts phrases of up to ``max_words`` words in chunks that own about ``chunk_words`` tokens.

    Input DataFrames must have non-null ``lang`` and ``text`` columns.
    """

    max_words: int
    min_count: int
    chunk_words: int

    def frequent_phrases(self, texts: DataFrame) -> DataFrame:
        """Return each ``lang`` and ``phrase`` whose ``count`` is at least ``min_count``.

        The empty phrase starts at every word, so its count is the language's total word count.
        """
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_phrases = n_bytes * self.max_words // _BYTES_PER_PHRASE_START
        counter = HashCounter.of_about(texts.sparkSession, n_phrases, self.min_count)
        candidates = counter.consult(
            self.dictionary(texts, n_bytes),
            self._weighted_hashes,
            (self.min_count,),
            lambda page, get_totals: self._count_by_words(
                page, get_totals, counter.buckets
            ),
            "bucket int, keys binary, sizes binary, counts binary",
        )
        buckets = distribute_groups_round_robin(candidates, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda bucket: self._add_up(bucket),
            "lang string, phrase string, count long",
        )

    def dictionary(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        """Return each distinct ``lang`` and ``chunk`` with its ``frequency`` and ``page``."""
        limit_arrow_batch_size(texts.sparkSession)
        parsed = texts.mapInArrow(
            self._parse, "lang string, chunk string, frequency long"
        )
        return (
            repartition_by_page(parsed, n_bytes, "lang", "chunk")
            .groupBy("page", "lang", "chunk")
            .agg(F.sum("frequency").alias("frequency"))
        )

    @property
    def _overlap(self) -> int:
        return self.max_words - 1

    def _parse(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into chunks and yield the chunk frequencies for each batch.

        Each text is padded with a trailing window of boundary tokens, which acts as a trigger.
        """
        for batch in batches:
            normalized = pc.replace_substring_regex(
                pc.ascii_lower(batch["text"]), _BOUNDARY_PATTERN, " . "
            )
            padding = f" {_BOUNDARY_TOKEN}" * self._overlap
            words = split_words(pc.binary_join_element_wise(normalized, padding, ""))
            sizes = np.bincount(words.rows)
            positions = positions_within_groups(sizes)
            tokens_left = sizes[words.rows] - self._overlap - positions

            word_hashes = np.pad(
                hash_texts(words.distinct)[words.ids], (0, self._overlap)
            )
            window_hashes = np.zeros(len(positions), np.uint64)
            for offset in range(self._overlap):
                window_hashes = (
                    window_hashes * 31 + word_hashes[offset : offset + len(positions)]
                )
            is_trigger = ((window_hashes >> 32) % self.chunk_words == 0) & (
                tokens_left > 0
            )
            bounds = np.flatnonzero(is_trigger | (positions == 0) | (tokens_left == 0))
            start_idx = np.flatnonzero(tokens_left[bounds] > 0)
            starts = bounds[start_idx]
            lengths = bounds[start_idx + 1] - bounds[start_idx] + self._overlap

            langs = batch["lang"].take(words.rows[starts])
            chunks = pa.table(
                {"lang": langs, "chunk": build_ngrams(words, starts, lengths)}
            )
            counts = chunks.group_by(chunks.column_names, False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "frequency"}).to_batches()

    def _phrases(
        self, page: pa.RecordBatch, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield start positions and hashes of the phrases the chunks own, by length from 1 up."""
        is_word = pc.not_equal(words.distinct, _BOUNDARY_TOKEN).to_numpy(
            zero_copy_only=False
        )[words.ids]
        sizes = np.bincount(words.rows)
        word_hashes = hash_texts(words.distinct)[words.ids]
        starts = np.flatnonzero(
            positions_within_groups(sizes) < sizes[words.rows] - self._overlap
        )
        hashes = hash_texts(page["lang"])[words.rows[starts]]
        for offset in range(self.max_words):
            can_extend = is_word[starts + offset]
            starts = starts[can_extend]
            hashes = splitmix64(hashes[can_extend] + word_hashes[starts + offset])
            yield starts, hashes

    def _weighted_hashes(self, page: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(page["chunk"])
        starts, hashes = map(np.concatenate, zip(*self._phrases(page, words)))
        return hashes, page["frequency"].to_numpy()[words.rows[starts]]

    def _count_by_words(
        self,
        page: pa.RecordBatch,
        get_totals: Callable[[np.ndarray], np.ndarray],
        n_buckets: int,
    ) -> pa.Table:
        """Compute a page's exact counts for the empty phrase and phrases with a frequent hash.

        Counts are packed into one row per bucket. Each key is a phrase and its language, separated
        by a newline.
        """
        words = split_words(page["chunk"])
        langs = page["lang"].dictionary_encode().indices.to_numpy()[words.rows]
        weights = page["frequency"].to_numpy()[words.rows]
        results = []

        def count_phrases(starts: np.ndarray, hashes: np.ndarray, length: int) -> None:
            columns = [
                langs[starts],
                *(words.ids[starts + offset] for offset in range(length)),
            ]
            group_ids = factorize(np.column_stack(columns))
            first_idx = first_occurrence_indices(group_ids)
            totals = _sum_by_group(group_ids, weights[starts], len(first_idx))
            lengths = np.full(len(first_idx), length)
            results.append(
                (hashes[first_idx] % n_buckets, starts[first_idx], lengths, totals)
            )

        for length, (starts, hashes) in enumerate(self._phrases(page, words), 1):
            if length == 1:
                count_phrases(starts, np.zeros_like(hashes), 0)
            is_candidate = get_totals(hashes) > 0
            count_phrases(starts[is_candidate], hashes[is_candidate], length)
        bucket_ids, *columns = map(np.concatenate, zip(*results))
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        starts, lengths, totals = (column[order] for column in columns)

        key_parts = build_ngrams(words, starts, lengths), page["lang"].take(
            words.rows[starts]
        )
        keys, key_offsets = pack_texts(pc.binary_join_element_wise(*key_parts, "\n"))
        buckets, bucket_sizes = np.unique(
            bucket_ids.astype(np.int32), return_counts=True
        )
        return pa.table(
            {
                "bucket": buckets,
                "keys": to_binary_array(
                    keys, np.diff(key_offsets[sizes_to_offsets(bucket_sizes)])
                ),
                "sizes": to_binary_array(
                    np.diff(key_offsets).astype(np.int32), bucket_sizes
                ),
                "counts": to_binary_array(totals, bucket_sizes),
            }
        )

    def _add_up(self, bucket: pa.Table) -> pa.Table:
        """Sum a bucket's packed counts across all pages and return its frequent phrases."""
        keys, sizes, counts = (
            pack_texts(col.combine_chunks())[0] for col in bucket.columns[1:]
        )
        encoded = (
            to_binary_array(keys, sizes.view(np.int32))
            .view(pa.string())
            .dictionary_encode()
        )
        totals = _sum_by_group(
            encoded.indices.to_numpy(), counts.view(np.int64), len(encoded.dictionary)
        )
        is_frequent = totals >= self.min_count
        key_parts = pc.split_pattern(
            encoded.dictionary.filter(is_frequent), "\n", max_splits=1
        )
        phrase, lang = (pc.list_element(key_parts, i) for i in (0, 1))
        return pa.table({"lang": lang, "phrase": phrase, "count": totals[is_frequent]})


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, n_groups: int
) -> np.ndarray:
    totals = np.zeros(n_groups, np.int64)
    np.add.at(totals, group_ids, counts)
    return totals
