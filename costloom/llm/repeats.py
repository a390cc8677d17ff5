"""Suffix-array deduplication: remove every passage that occurs more than once in the corpus.

A *window* is a substring of ``min_bytes`` bytes in a document. Its *anchor* is its minimizer: the
half-length substring with the lowest hash. Equal windows therefore have equal anchors at the same
offset. Consecutive windows that share an anchor form a *segment* (also called a *stretch*).

1. Count anchors across the corpus and keep only segments whose anchor occurs at least twice.
   Identical texts, compared byte by byte, emit their segments once.
2. Shuffle segments by anchor. Each task sorts the suffixes that start at the anchors, and the
   reversed text before them, into two sparse suffix arrays. Two windows are equal if and only if
   they fall in the same interval of both.
3. Salt frequent anchors across several tasks. Each task forwards its distinct windows in segments
   a tenth as wide, anchored on the whole substring that their windows share. These longer anchors
   are counted and sorted in the next round, so only keys that stay hot are narrowed to single
   windows. A window with too many copies for one sort is salted and forwarded again.
4. Merge each document's repeated windows into spans and remove them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from costloom.llm.arrays import (
    to_list_array,
    pack_texts,
    mark_run_starts,
    rebatch_by_group,
)
from costloom.llm.steps import (
    ROW_KEY,
    Materializer,
    compact_partitions,
    keep,
    let,
    merge_spans,
    apply_text_udf,
    row_key,
    get_shuffle_partitions,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from costloom.llm.suffix_sort import SuffixArray, powers, sort_suffixes
from costloom.operators.skew import lookup_join

_ANCHOR_BASE = 0x9E3779B97F4A7C13
_WINDOWS_PER_SCAN = 1 << 16
_DOCUMENTS_PER_TASK = 50_000
_SORTS_PER_TASK = 4
_SMALLEST_SORT = 128
_NARROWING = 10

# ``lead`` is the anchor's offset in ``body``; ``starts`` are the body's offsets in the document.
# ``width`` is the number of offsets that an anchor of this size can have in a window.
_STRETCHES = """row_hash long, row_check long, anchor long, parts long, lead long, body binary,
    starts array<long>, is_copied boolean, width long"""
# Each row is a repeated span or, if ``body`` is set, a narrower segment to compare across tasks.
_FINDINGS = """row_hash long, row_check long, start long, stop long, parts long, body binary,
    lead long"""


class _Segments(NamedTuple):
    """Segments, located by their byte offsets in a batch."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stretches_per_sort: int = 2048,
    key_seed: int = 0,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those in the same document. Matches
    never cross document boundaries. Adds ``removed_spans`` (maximal zero-based byte ranges,
    ``stop`` exclusive), ``kept_bytes``, and ``kept_text``, which also drops any character that a
    span boundary splits.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. Long texts are scanned in chunks. Empty input
    produces empty output. Added columns overwrite existing columns of the same name.

    ``stretches_per_sort`` only affects partitioning; sorts are smaller when tasks have few rows.
    If two different texts collide on a 128-bit key, the job fails; rerun with another ``key_seed``.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    text = coalesce(text_col, lit("")).cast("binary")
    keyed = nest_input_columns(
        docs, id=id_col, text=text, **row_key(lit(key_seed), text)
    )
    with workspace(docs.sparkSession, "repeats") as materialize:
        shared_anchors = _find_shared_anchors(keyed, min_bytes, materialize)
        sort_size, max_parts = _estimate_sort_sizes(shared_anchors, stretches_per_sort)
        stretches = (
            _distinct_texts(keyed)
            .join(shared_anchors, ROW_KEY)
            .mapInArrow(
                lambda batches: _extract_segments(batches, min_bytes, sort_size),
                _STRETCHES,
            )
        )
        results = materialize(_sort_by_anchor(stretches, min_bytes))
        repeated = results.where("body IS NULL")
        fan_in, width = max(2, sort_size), _initial_width(min_bytes)
        while max_parts > 1:
            width = _next_width(width)
            forwarded, max_parts = _forward_segments(
                results, min_bytes, width, fan_in
            ), ceil(max_parts / fan_in)
            if width > 1:
                forwarded, max_parts = _recount_anchors(forwarded, fan_in, materialize)
            results = materialize(_sort_by_anchor(forwarded, min_bytes))
            repeated = repeated.union(results.where("body IS NULL"))
        spans = keep(compact_partitions(merge_spans(repeated)), "repeats")

    with_spans = lookup_join(
        keyed,
        spans,
        ROW_KEY,
        "left",
        spread_by=["id"],
        rows_per_task=_DOCUMENTS_PER_TASK,
    ).withColumn("removed_spans", coalesce("spans", array()))
    # Spark copies a binary column on every access, so read the text once for all its spans.
    kept_bytes = let(
        col("text"), lambda raw: _remove_spans(raw, whole_characters=False)
    )
    kept_text = let(col("text"), lambda raw: _remove_spans(raw, whole_characters=True))
    deduped = with_spans.withColumns(
        {"kept_bytes": kept_bytes.cast("binary"), "kept_text": kept_text}
    )
    return restore_input_columns(deduped, "removed_spans", "kept_bytes", "kept_text")


def _distinct_texts(keyed: DataFrame) -> DataFrame:
    """Deduplicate texts by key, failing on a hash collision (a key's min and max text differ)."""
    collision = raise_error("two different texts share a key; choose another key_seed")
    text = when(F.min("text") == F.max("text"), F.min("text")).otherwise(collision)
    return keyed.groupBy(*ROW_KEY).agg(
        text.alias("text"), expr("count(*) > 1 AS is_copied")
    )


def _estimate_sort_sizes(
    shared_anchors: DataFrame, max_sort_size: int
) -> tuple[int, int]:
    """Return the segments per sort and the number of sorts that the most frequent anchor needs."""
    n_segments, max_count = shared_anchors.selectExpr(
        "sum(size(shared))", "max(array_max(shared.count))"
    ).first()
    target_size = (n_segments or 0) // (
        _SORTS_PER_TASK * get_shuffle_partitions(shared_anchors.sparkSession)
    )
    sort_size = min(max_sort_size, max(_SMALLEST_SORT, target_size))
    return sort_size, ceil((max_count or 1) / sort_size)


def _find_shared_anchors(
    keyed: DataFrame, length: int, materialize: Materializer
) -> DataFrame:
    """Return each text's anchors that occur at least twice in the corpus, with their counts."""
    anchors = apply_text_udf(
        lambda texts: _extract_anchors(texts, length), "text", "array<long>", 4 << 20
    )
    anchor_lists = materialize(keyed.select(*ROW_KEY, anchors.alias("anchors")))
    occurrences = anchor_lists.select("row_hash", explode("anchors").alias("anchor"))
    shared_anchors = occurrences.groupBy("anchor").count().where("count > 1")
    anchors_by_text = (
        lookup_join(occurrences, shared_anchors, ["anchor"], spread_by=["row_hash"])
        .groupBy("row_hash")
        .agg(sort_array(collect_set(struct("anchor", "count"))).alias("shared"))
        .join(anchor_lists.select(*ROW_KEY).distinct(), "row_hash")
    )
    return materialize(compact_partitions(anchors_by_text))


def _initial_width(length: int) -> int:
    return length - length // 2 + 1


def _next_width(width: int) -> int:
    return max(1, width // _NARROWING)


def _forward_segments(
    results: DataFrame, length: int, width: int, fan_in: int
) -> DataFrame:
    """Select the segments forwarded by salted sorts, sizing ``parts`` for one copy per sort."""
    return results.where("body IS NOT NULL").selectExpr(
        *ROW_KEY,
        f"xxhash64(substring(body, int(lead) + 1, {length - width + 1})) AS anchor",
        *(f"ceil(parts / {fan_in}) AS parts", "lead", "body", "array(start) AS starts"),
        *("false AS is_copied", f"{width}L AS width"),
    )


def _recount_anchors(
    stretches: DataFrame, sort_size: int, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return the segments whose anchor repeats, with ``parts`` recounted, and the max ``parts``."""
    counts = stretches.groupBy("anchor").count().where("count > 1")
    shared_anchors = materialize(
        compact_partitions(
            counts.selectExpr("anchor", f"ceil(count / {sort_size}) AS parts")
        )
    )
    with_parts = lookup_join(
        stretches.drop("parts"), shared_anchors, ["anchor"], spread_by=["row_hash"]
    )
    return (
        with_parts.select(stretches.columns),
        shared_anchors.agg(F.max("parts")).first()[0] or 1,
    )


def _sort_by_anchor(stretches: DataFrame, length: int) -> DataFrame:
    def find_partition_repeats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor", "part"]):
            yield from _find_repeats(batch, length)

    return (
        stretches.withColumn("part", pmod("row_hash", "parts"))
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(find_partition_repeats, _FINDINGS)
    )


def _remove_spans(text: Column, whole_characters: bool) -> Column:
    """Remove ``removed_spans`` from the binary ``text`` and concatenate the remaining slices."""
    spans = col("removed_spans")

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        def boundary_or_null(candidate: Column) -> Column:
            is_continuation = substring(text, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return when(~is_continuation, candidate)

        return coalesce(
            *(boundary_or_null(offset + direction * step) for step in range(4)), offset
        )

    def slice_text(begin: Column, end: Column) -> Column:
        if whole_characters:
            begin = align_to_char_boundary(begin, 1)
            end = align_to_char_boundary(end, -1)
        return substring(text, begin + 1, end - begin).cast("string")

    begins = concat(array(lit(0)), spans["stop"])
    ends = concat(spans["start"], array(F.length(text)))
    return array_join(zip_with(begins, ends, slice_text), "")


def _scan_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[_Segments]:
    """Group all windows of the texts into segments, a bounded number of windows at a time."""
    anchor_size = length // 2
    width = _initial_width(length)
    chunk_size = _WINDOWS_PER_SCAN + length - 1
    position_mask = np.uint64((1 << chunk_size.bit_length()) - 1)
    weights = powers(_ANCHOR_BASE, chunk_size + 1)[1:]
    inverses = powers(pow(_ANCHOR_BASE, -1, 2**64), chunk_size)
    positions = np.arange(chunk_size, dtype=np.uint64)
    for begin in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        chunk = data[begin : begin + chunk_size]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * weights[: len(chunk)], out=sums[1:])
        hashes = (sums[anchor_size:] - sums[:-anchor_size]) * inverses[
            : len(sums) - anchor_size
        ]

        # Pack the position into the low bits so a window's minimum is its leftmost lowest hash.
        minima = (hashes & ~position_mask) | positions[: len(hashes)]
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        first_windows = np.flatnonzero(mark_run_starts(minima))
        anchor_offsets = (minima[first_windows] & position_mask).astype(np.int64)
        rows = np.searchsorted(offsets, begin + anchor_offsets, side="right") - 1
        starts = np.maximum(begin + first_windows, offsets[rows])
        last_windows = begin + np.append(first_windows[1:], len(minima)) - 1
        stops = np.minimum(last_windows + length, offsets[rows + 1])
        columns = (
            rows,
            starts,
            stops,
            begin + anchor_offsets - starts,
            hashes[anchor_offsets].view(np.int64),
        )
        yield _Segments(*(column[stops - starts >= length] for column in columns))


def _extract_anchors(texts: pa.Array, length: int) -> pa.ListArray:
    """Return each text's anchors, each at most twice per chunk, which is enough to find repeats."""
    anchor_chunks = [np.empty(0, np.int64)]
    sizes = np.zeros(len(texts), np.int64)
    for segments in _scan_segments(*pack_texts(texts), length):
        order = np.lexsort((segments.anchors, segments.rows))
        rows = segments.rows[order]
        anchors = segments.anchors[order]
        is_first = mark_run_starts(rows, anchors)
        in_first_two = is_first | np.roll(is_first, 1)
        anchor_chunks.append(anchors[in_first_two])
        sizes += np.bincount(rows[in_first_two], minlength=len(texts))
    return to_list_array(np.concatenate(anchor_chunks), sizes)


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, sort_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments with shared anchors, collapsing a periodic text's duplicates into one row."""
    for batch in batches:
        anchor_counts = batch["shared"].flatten()
        shared_anchors, first_indices = np.unique(
            anchor_counts.field("anchor").to_numpy(), return_index=True
        )
        parts = (
            anchor_counts.field("count").to_numpy()[first_indices] - 1
        ) // sort_size + 1
        data, offsets = pack_texts(batch["text"])
        raw = data.tobytes()
        for segments in _scan_segments(data, offsets, length):
            slots = np.searchsorted(shared_anchors, segments.anchors) % len(
                shared_anchors
            )
            is_shared = shared_anchors[slots] == segments.anchors
            columns = (
                segments.rows,
                slots,
                segments.leads,
                segments.starts,
                segments.stops,
            )
            starts_by_segment = defaultdict(list)
            for row, slot, lead, start, stop in zip(
                *(c[is_shared].tolist() for c in columns)
            ):
                starts_by_segment[row, slot, lead, raw[start:stop]].append(
                    start - int(offsets[row])
                )
            if starts_by_segment:
                rows, slots, leads, bodies = map(list, zip(*starts_by_segment))
                yield pa.record_batch(
                    {
                        **{name: batch[name].to_numpy()[rows] for name in ROW_KEY},
                        "anchor": shared_anchors[slots],
                        "parts": parts[slots],
                        "lead": pa.array(leads, pa.int64()),
                        "body": pa.array(bodies, pa.binary()),
                        "starts": pa.array(
                            list(starts_by_segment.values()), pa.list_(pa.int64())
                        ),
                        "is_copied": batch["is_copied"].take(rows),
                        "width": np.full(len(rows), _initial_width(length)),
                    }
                )


def _find_repeats(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in complete segment groups, and the narrower segments to forward."""
    data, offsets = pack_texts(batch["body"])
    leads = batch["lead"].to_numpy()
    tails = np.diff(offsets) - leads
    group_starts = np.flatnonzero(
        mark_run_starts(batch["anchor"].to_numpy(), batch["part"].to_numpy())
    )
    group_sizes = np.diff(group_starts, append=len(batch))

    padded = np.pad(data, length + 1)
    anchor_offsets = offsets[:-1] + leads + length + 1
    suffixes = sliding_window_view(padded, length + 1)[anchor_offsets]
    reversed_prefixes = sliding_window_view(padded[::-1], leads.max() + 1)[
        len(padded) - anchor_offsets
    ]
    forward = sort_suffixes(suffixes, tails, group_sizes)
    backward = sort_suffixes(reversed_prefixes, leads, group_sizes)

    n_occurrences = pc.list_value_length(batch["starts"]).to_numpy()
    first_start = pc.list_element(batch["starts"], 0).to_numpy()
    is_duplicate = (n_occurrences > 1) | batch["is_copied"].to_numpy(
        zero_copy_only=False
    )
    is_salted = batch["parts"].to_numpy() > 1
    # All windows in a segment overlap, so the repeated ones form a single span.
    begins = np.full(len(batch), length)
    ends = np.zeros(len(batch), np.int64)
    width = _next_width(batch["width"][0].as_py())
    # Equal windows have the same lead, so they fall into one band and get the same longer anchor.
    for band_start in range(0, leads.max() + 1, width):
        min_leads, max_leads = np.full(len(batch), length), np.full(len(batch), -1)
        for lead in range(band_start, min(band_start + width, leads.max() + 1)):
            has_window = (leads >= lead) & (tails >= length - lead)
            rows, is_first = _group_equal_windows(
                forward, backward, has_window, lead, length - lead
            )
            repeated = rows[~(is_first & np.roll(is_first, -1)) | is_duplicate[rows]]
            begins[repeated] = leads[repeated] - lead
            ends[repeated] = np.maximum(ends[repeated], begins[repeated] + length)
            distinct = rows[is_first & is_salted[rows]]
            min_leads[distinct], max_leads[distinct] = (
                np.minimum(min_leads[distinct], lead),
                lead,
            )
        if len(forwarded := np.flatnonzero(max_leads >= 0)):
            min_leads, max_leads = min_leads[forwarded], max_leads[forwarded]
            starts, sizes = (
                first_start[forwarded] + leads[forwarded] - max_leads,
                length + max_leads - min_leads,
            )
            bodies = [
                padded[pos : pos + n].tobytes()
                for pos, n in zip(anchor_offsets[forwarded] - max_leads, sizes)
            ]
            yield _build_result_batch(
                batch, forwarded, starts, starts + sizes, bodies, max_leads - band_start
            )

    rows = np.repeat(np.arange(len(batch)), n_occurrences)
    segment_starts = batch["starts"].flatten().to_numpy()[ends[rows] > 0]
    rows = rows[ends[rows] > 0]
    starts = segment_starts + begins[rows]
    stops = segment_starts + ends[rows]
    is_span_start = mark_run_starts(rows) | (starts > np.roll(stops, 1))
    yield _build_result_batch(
        batch,
        rows[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )


def _group_equal_windows(
    forward: SuffixArray,
    backward: SuffixArray,
    has_window: np.ndarray,
    lead: int,
    tail: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Group the windows that cover ``lead`` bytes before the anchor and ``tail`` bytes from it.

    Returns their segment indices, with equal windows adjacent, and a mask of each group's first.
    """
    left_ids = np.empty(len(has_window), np.int64)
    left_ids[backward.order] = np.cumsum(backward.shared < lead)
    mask = has_window[forward.order]
    rows = forward.order[mask]
    group_ids = (
        np.cumsum(forward.shared < tail)[mask] * (len(left_ids) + 1) + left_ids[rows]
    )
    order = np.argsort(group_ids, kind="stable")
    return rows[order], mark_run_starts(group_ids[order])


def _build_result_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    bodies: list[bytes] | None = None,
    leads: np.ndarray | None = None,
) -> pa.RecordBatch:
    body = pa.array(bodies, pa.binary()) if bodies else pa.nulls(len(rows), pa.binary())
    keys = {name: batch[name].take(rows) for name in ROW_KEY}
    lead = leads if bodies else pa.nulls(len(rows), pa.int64())
    segment_columns = {"parts": batch["parts"].take(rows), "body": body, "lead": lead}
    return pa.record_batch({**keys, "start": starts, "stop": stops, **segment_columns})
