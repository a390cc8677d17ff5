"""Corpus-wide hash counting that shuffles only a few bytes per hash.

Rows are partitioned into *pages* and hashes into *buckets*. Both have a bounded size, so their
number grows with the corpus. A page sends one row to a bucket, holding a 32-bit fingerprint and a
count for each of its distinct hashes in that bucket. Even the most frequent hash therefore costs
only one entry per page. The bucket sums the counts and can respond to each page in the same format.

Hashes with the same bucket and fingerprint are counted together. Totals may overcount but never
undercount, so callers must verify the candidates they select against the actual values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from costloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    pack_texts,
    mark_run_starts,
)
from costloom.llm.steps import get_shuffle_partitions

PAGE_BYTES = 3 << 20
HASHES_PER_BUCKET = 2 << 20

ENTRIES = "page int, bucket int, hashes binary, counts binary"


def repartition_by_page(df: DataFrame, total_bytes: int, *key: str) -> DataFrame:
    """Add a ``page`` column derived from the hash of ``key``, and repartition by it."""
    n_pages = _group_count(df.sparkSession, total_bytes, PAGE_BYTES)
    return distribute_groups_round_robin(
        df.withColumn("page", pmod(F.hash(*key), lit(n_pages))), "page"
    )


def distribute_groups_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign numbered groups to partitions round-robin, avoiding the skew of hash partitioning."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), group_id_col)


def _group_count(spark: SparkSession, total: int, per_group: int) -> int:
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, ceil(total / (per_group * n_partitions)))


@dataclass(frozen=True)
class HashCounter:
    """Tracks ``counters`` counts per hash, each capped at ``ceiling`` to reduce shuffle size."""

    buckets: int
    ceiling: int
    counters: int

    @classmethod
    def of_about(
        cls, spark: SparkSession, hashes: int, ceiling: int, counters: int = 1
    ) -> Self:
        """Create a counter sized for the estimated number of ``hashes``."""
        return cls(_group_count(spark, hashes, HASHES_PER_BUCKET), ceiling, counters)

    def consult(
        self,
        pages: DataFrame,
        extract_hashes: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
        min_counts: Sequence[int],
        use: Callable[[pa.RecordBatch, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Process each page with access to corpus-wide counts, without broadcasting them.

        ``extract_hashes`` returns a page's hashes and their increments for each counter. ``use``
        then receives that page and a lookup function from its hashes to the totals of their first
        counter. The lookup returns 0 for a hash unless all of its totals reach ``min_counts``.
        """

        def count_page(page: pa.Table) -> pa.Table:
            return self.entries(
                *extract_hashes(_to_record_batch(page)), page=page["page"][0].as_py()
            )

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            page_ids, keys, counts = self._unpack(bucket)
            order, sizes, totals = _sum_by_hash(keys << 32, counts.T)
            is_frequent = (totals >= min_counts).all(axis=1)
            selected = order[np.repeat(is_frequent, sizes)]
            totals = np.repeat(totals[is_frequent], sizes[is_frequent], axis=0)[
                np.argsort(selected)
            ]
            selected.sort()
            return self._pack(page_ids[selected], keys[selected], totals)

        def process_page(page: pa.Table, page_totals: pa.Table) -> pa.Table:
            _, keys, totals = self._unpack(page_totals)

            def lookup_totals(hashes: np.ndarray) -> np.ndarray:
                indices = pc.index_in(self._keys(hashes), pa.array(keys)).fill_null(
                    len(keys)
                )
                return np.append(totals[:, 0], 0)[indices.to_numpy()]

            return use(_to_record_batch(page), lookup_totals)

        partial_counts = distribute_groups_round_robin(
            pages.groupBy("page").applyInArrow(count_page, ENTRIES), "bucket"
        )
        global_counts = distribute_groups_round_robin(
            partial_counts.groupBy("bucket").applyInArrow(aggregate_bucket, ENTRIES),
            "page",
        )
        return (
            pages.groupBy("page")
            .cogroup(global_counts.groupBy("page"))
            .applyInArrow(process_page, schema)
        )

    def entries(
        self, hashes: np.ndarray, *counts: np.ndarray, page: int = 0
    ) -> pa.Table:
        """Sum the counts per distinct hash and return rows with the ``ENTRIES`` schema."""
        order, sizes, totals = _sum_by_hash(hashes, counts)
        keys = self._keys(hashes[order[sizes_to_offsets(sizes)[:-1]]])
        return self._pack(np.full(len(keys), page, np.int32), keys, totals)

    def totals(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the low 32 bits and a row of totals for each distinct hash in a whole bucket."""
        _, keys, counts = self._unpack(bucket)
        order, sizes, totals = _sum_by_hash(keys << 32, counts.T)
        return keys[order[sizes_to_offsets(sizes)[:-1]]].astype(np.uint32), totals

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each hash's high 32 bits with its bucket id, which is monotonic in those bits."""
        return ((hashes >> 32) * self.buckets) >> 32 << 32 | hashes & 0xFFFFFFFF

    def _pack(
        self, page_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        bucket_ids = (keys >> 32).astype(np.int32)
        run_starts = np.flatnonzero(mark_run_starts(page_ids, bucket_ids))
        sizes = np.diff(run_starts, append=len(keys))
        capped = np.minimum(counts, self.ceiling).astype(
            np.min_scalar_type(self.ceiling)
        )
        return pa.table(
            {
                "page": page_ids[run_starts],
                "bucket": bucket_ids[run_starts],
                "hashes": to_binary_array(keys.astype(np.uint32), sizes),
                "counts": to_binary_array(capped, sizes),
            }
        )

    def _unpack(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = pack_texts(table["hashes"].combine_chunks())
        counts, _ = pack_texts(table["counts"].combine_chunks())
        sizes = np.diff(offsets) // 4
        keys = np.repeat(table["bucket"].to_numpy().astype(np.uint64) << 32, sizes)
        keys |= hashes.view(np.uint32)
        counts = counts.view(np.min_scalar_type(self.ceiling)).reshape(
            -1, self.counters
        )
        return np.repeat(table["page"].to_numpy(), sizes), keys, counts


def _sum_by_hash(
    hashes: np.ndarray, counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Sort hashes by their high bits; return the order and the sizes and sums of equal runs."""
    # Packing indices into the low bits and sorting is several times faster than ``argsort``.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    run_offsets = np.append(np.flatnonzero(mark_run_starts(hashes[order])), len(order))
    sums = [np.diff(sizes_to_offsets(count[order])[run_offsets]) for count in counts]
    return order, np.diff(run_offsets), np.column_stack(sums)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())
