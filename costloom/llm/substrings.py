"""Substring deduplication using fixed-block anchors, keeping each passage's first occurrence.

1. Each document is split into consecutive *blocks* of half a window, which are indexed. Every
   window contains a full block, so the index covers the first occurrence of every duplicate window.
2. The half window starting at each word *probes* the index by its rolling hash.
3. The *hits* on a block are grouped with their surrounding words and extended in both directions.
   Each additional word refines them into smaller equivalence classes, which avoids pairwise
   comparisons. A hit is a duplicate for as far as it shares a class with an earlier block.
4. Each document's extended matches are merged into maximal spans and removed.

A *hot* block has too many hits for one task. To avoid skew, these hits are expanded map-side to
each surrounding window, and an aggregation by window text then finds the first occurrence of each.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    count,
    count_distinct,
    expr,
    lead,
    least,
    lit,
    struct,
)

from costloom.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    first_occurrence_indices,
    hash_texts,
    factorize,
    sizes_to_offsets,
    pack_texts,
    positions_within_groups,
    mark_run_starts,
    splitmix64,
    split_words,
    to_struct_array,
    rebatch_by_group,
    build_ngrams,
    find_word_starts,
)
from costloom.llm.steps import (
    ROW_KEY,
    keep,
    limit_arrow_batch_size,
    merge_spans,
    row_key,
    get_shuffle_partitions,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from costloom.llm.tally import HashCounter, repartition_by_page
from costloom.operators.skew import lookup_join

_HASH_BASE = np.uint64(0x9E3779B97F4A7C13)
_BYTES_PER_WORD = 6
_DOCUMENTS_PER_TASK = 50_000
# The default hot block threshold is 0.1% of the words per task, clamped to these bounds.
_FEWEST_IN_CROWD, _MOST_IN_CROWD = 32, 4096

_CORPUS_ORDER = ["id IS NULL", "id", *ROW_KEY, "start"]


def deduplicate_substrings(
    docs: DataFrame,
    window_words: int = 20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd: int | None = None,
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Words are split on ASCII whitespace and compared exactly, and windows never cross documents.
    Adds ``n_words``, ``removed_spans`` (maximal zero-based word ranges, ``stop`` exclusive) and
    ``kept_text``, the text without those words and their trailing whitespace. Existing columns
    with these names are replaced.

    Null text is treated as empty, text is never truncated, and empty input gives empty output.
    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text count as one document, and each receives its result. ``crowd`` is the hot block threshold,
    the maximum number of hits on a block to group in one task. It only affects partitioning.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    spark = docs.sparkSession
    text = coalesce(text_col, lit(""))
    limit_arrow_batch_size(spark)
    keyed = nest_input_columns(docs, id=id_col, text=text, **row_key(id_col, text))
    texts = keyed.drop("row")
    n_rows, n_documents, n_bytes = texts.agg(
        count("*"),
        count_distinct(*ROW_KEY),
        expr("coalesce(sum(octet_length(text)), 0)"),
    ).first()
    if n_documents < n_rows:
        texts = texts.dropDuplicates(ROW_KEY)

    n_words = n_bytes // _BYTES_PER_WORD
    if crowd is None:
        crowd = min(
            max(n_words // (1000 * get_shuffle_partitions(spark)), _FEWEST_IN_CROWD),
            _MOST_IN_CROWD,
        )
    matcher = _AnchorMatcher(window_words, crowd)
    # A block always matches itself, so require two occurrences, at least one of them a block.
    hits = HashCounter.of_about(spark, n_words, crowd + 1, counters=2).consult(
        repartition_by_page(texts, n_bytes, *ROW_KEY),
        matcher.probes,
        (2, 1),
        matcher.hits,
        f"""id {dict(texts.dtypes)["id"]}, row_hash long, row_check long, start long, stop long,
            body string, anchor long, lead long""",
    )
    with workspace(spark, "substrings") as materialize:
        hits = materialize(hits)
        extended_spans = materialize(
            _extend_matches(hits.where("anchor IS NOT NULL"), matcher)
        )
        windows = hits.where("anchor IS NULL AND body IS NOT NULL")
        hot_spans = _exclude_first_occurrences(
            hits.where("body IS NULL"), windows, window_words
        )
        spans = keep(merge_spans(extended_spans.union(hot_spans)), "substrings")

    with_spans = lookup_join(
        keyed,
        spans,
        ROW_KEY,
        "left",
        spread_by=["id"],
        rows_per_task=_DOCUMENTS_PER_TASK,
    ).withColumn("removed_spans", coalesce("spans", array()))
    deduped = with_spans.withColumn(
        "cut", _remove_spans("text", "removed_spans")
    ).select("*", "cut.*")
    return restore_input_columns(deduped, "n_words", "removed_spans", "kept_text")


class _Probes(NamedTuple):
    """A page's words, with the start positions and hashes of its half windows.

    ``before`` is each word's position in its text, and ``ahead`` is the number of words remaining
    in that text, including the word itself.
    """

    words: TokenizedTexts
    before: np.ndarray
    ahead: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class _AnchorMatcher:
    """Executor-side block probing and match extension for windows of ``window`` words."""

    window: int
    crowd: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a full block."""
        return (self.window + 1) // 2

    def probes(self, page: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each half window's hash, with increments for the occurrence and block counters."""
        half_windows = self._roll(page["text"])
        is_block = half_windows.before[half_windows.starts] % self.block == 0
        return half_windows.hashes, np.ones_like(is_block), is_block

    def hits(
        self, page: pa.RecordBatch, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        """Return a page's hits as word ranges from ``start`` to ``stop`` within their documents.

        A row with an ``anchor`` is a hit that starts ``lead`` words into its ``body``. A row with
        only a body is the page's first occurrence of a window around a hot block. A row with
        neither is a maximal run of such windows, whether or not they are first occurrences.
        """
        page = page.sort_by([(name, "ascending") for name in ("id", *ROW_KEY)])
        words, positions, remaining, starts, hashes = self._roll(page["text"])
        counts = lookup_counts(hashes)
        is_hit = (counts > 0) & (counts <= self.crowd)
        hits = starts[is_hit]
        anchor_offsets = np.minimum(positions[hits], self.block - 1)

        hot_prefix_sums = sizes_to_offsets(
            np.bincount(starts[counts > self.crowd], minlength=len(remaining))
        )
        windows = np.flatnonzero(remaining >= self.window)
        windows = windows[
            hot_prefix_sums[windows + self.block] > hot_prefix_sums[windows]
        ]
        window_word_ids = sliding_window_view(
            np.pad(words.ids, (0, self.window)), self.window
        )[windows]
        first_windows = windows[first_occurrence_indices(factorize(window_word_ids))]
        run_starts = np.flatnonzero(mark_run_starts(windows - np.arange(len(windows))))

        def build_rows(
            span_starts: np.ndarray, sizes: np.ndarray, **extra_cols: pa.Array
        ) -> pa.Table:
            doc_keys = {
                name: page[name].take(words.rows[span_starts])
                for name in ("id", *ROW_KEY)
            }
            span = {
                "start": positions[span_starts],
                "stop": positions[span_starts] + sizes,
            }
            return pa.table({**doc_keys, **span, **extra_cols})

        span_starts = np.append(hits - anchor_offsets, first_windows)
        sizes = np.minimum(remaining[np.append(hits, first_windows)], self.window)
        sizes[: len(hits)] += anchor_offsets
        null_anchors = pa.nulls(len(first_windows), pa.int64())
        body_rows = build_rows(
            span_starts,
            sizes,
            body=build_ngrams(words, span_starts, sizes),
            anchor=pa.concat_arrays(
                [pa.array(hashes[is_hit].view(np.int64)), null_anchors]
            ),
            lead=pa.concat_arrays([pa.array(anchor_offsets), null_anchors]),
        )
        run_rows = build_rows(
            windows[run_starts],
            np.diff(run_starts, append=len(windows)) + self.window - 1,
        )
        return pa.concat_tables([body_rows, run_rows], promote_options="default")

    def extend(self, hits: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spans over which hits match an earlier block.

        The hits on each block must be in corpus order.
        """
        words = split_words(hits["body"])
        anchor_offsets = hits["lead"].to_numpy()
        hit_indices = np.arange(len(hits))
        max_offset = self.block - 1
        # Pad each hit beyond its document's boundaries with a unique sentinel that matches nothing.
        word_matrix = np.tile(
            len(words.distinct) + hit_indices, (max_offset + self.window, 1)
        )
        word_matrix[
            max_offset
            - anchor_offsets[words.rows]
            + positions_within_groups(np.bincount(words.rows)),
            words.rows,
        ] = words.ids
        block_classes = factorize(word_matrix[max_offset : max_offset + self.block].T)
        left_classes = _match_classes_by_step(
            block_classes, word_matrix[:max_offset][::-1]
        )
        right_classes = _match_classes_by_step(
            block_classes, word_matrix[max_offset + self.block :]
        )

        positions = hits["start"].to_numpy() + anchor_offsets
        blocks = np.flatnonzero(positions % self.block == 0)
        starts, stops = positions.copy(), positions.copy()
        for offset, left in enumerate(left_classes):
            classes = _refine_classes(
                left, right_classes[self.window - self.block - offset]
            )
            first_block = np.full(len(hits), len(hits))
            np.minimum.at(first_block, classes[blocks], blocks)
            is_duplicate = first_block[classes] < hit_indices
            starts[is_duplicate] = positions[is_duplicate] - offset
            stops[is_duplicate] = np.maximum(
                stops[is_duplicate], starts[is_duplicate] + self.window
            )
        keys = {name: hits[name] for name in ROW_KEY}
        return pa.record_batch({**keys, "start": starts, "stop": stops}).filter(
            starts < stops
        )

    def _roll(self, texts: pa.Array) -> _Probes:
        words = split_words(texts)
        sizes = np.bincount(words.rows)
        positions = positions_within_groups(sizes)
        remaining = sizes[words.rows] - positions
        word_hashes = np.pad(hash_texts(words.distinct)[words.ids], (0, self.block))
        rolling_hashes = np.zeros(len(positions), np.uint64)
        for step in range(self.block):
            rolling_hashes *= _HASH_BASE
            rolling_hashes += word_hashes[step : step + len(positions)]
        starts = np.flatnonzero(remaining >= self.block)
        return _Probes(
            words, positions, remaining, starts, splitmix64(rolling_hashes[starts])
        )


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign an equivalence class to each distinct (class, value) pair."""
    return factorize(classes.astype(np.int64) << 32 | values)


def _match_classes_by_step(classes: np.ndarray, steps: np.ndarray) -> list[np.ndarray]:
    """Return the hits' equivalence classes after extending by 0, 1, 2, ... words."""
    classes_by_step = [classes]
    for word_ids in steps:
        classes_by_step.append(_refine_classes(classes_by_step[-1], word_ids))
    return classes_by_step


def _extend_matches(hits: DataFrame, matcher: _AnchorMatcher) -> DataFrame:
    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(matcher.extend, rebatch_by_group(batches, ["anchor"]))

    return (
        hits.repartition(get_shuffle_partitions(hits.sparkSession), "anchor")
        .sortWithinPartitions("anchor", *map(expr, _CORPUS_ORDER), "lead")
        .mapInArrow(extend, "row_hash long, row_check long, start long, stop long")
    )


def _exclude_first_occurrences(
    runs: DataFrame, windows: DataFrame, width: int
) -> DataFrame:
    """Split ``runs`` of windows into spans that exclude each window's first occurrence."""
    first = F.min(struct(*map(expr, _CORPUS_ORDER))).alias("first")
    first_occurrences = windows.groupBy("body").agg(first).select("first.*")
    gaps = runs.selectExpr(*ROW_KEY, "start - 1 AS gap", "stop").union(
        first_occurrences.selectExpr(*ROW_KEY, "start", "NULL")
    )
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("gap")
    stop = least(
        F.max("stop").over(window_spec), lead("gap").over(window_spec) + width - 1
    )
    spans = gaps.select(*ROW_KEY, expr("gap + 1 AS start"), stop.alias("stop"))
    return spans.where(f"stop - start >= {width}")


def _remove_spans(text_col: str, spans_col: str) -> Column:
    @arrow_udf("n_words long, kept_text string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = pack_texts(texts)
        word_starts = find_word_starts(data, offsets)
        first_words = np.searchsorted(word_starts, offsets)
        word_starts, rows = (
            np.append(word_starts, len(data)),
            pc.list_parent_indices(spans).to_numpy(),
        )
        byte_starts, byte_stops = (
            np.minimum(
                word_starts[first_words[rows] + boundary.to_numpy()], offsets[rows + 1]
            )
            for boundary in spans.flatten().flatten()
        )
        lengths = np.diff(
            np.column_stack([byte_starts, byte_stops]).ravel(),
            prepend=0,
            append=len(data),
        )
        kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        sizes = np.diff(offsets) - np.bincount(
            rows, byte_stops - byte_starts, len(texts)
        ).astype(np.int64)
        kept_text = to_binary_array(kept_bytes, sizes).view(pa.string())
        return to_struct_array(n_words=np.diff(first_words), kept_text=kept_text)

    return remove_spans_udf.asNondeterministic()(text_col, spans_col)
