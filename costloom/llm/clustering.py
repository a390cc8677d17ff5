"""Exact k-means on integer vectors using dictionary-encoded subvectors.

Dimensions are split into *blocks*. A *page* of vectors is stored losslessly as one dictionary of
distinct subvectors per block, plus one code per block for each vector. Each iteration computes the
distance from every dictionary entry to every centroid once, then gets a vector's distance by
summing the lookups for its codes. Centroids are updated from per-cluster counts of each entry, so
the vectors are never decoded.

As in a columnar file, each page has its own dictionaries. An iteration is therefore a single scan
that shuffles only partial sums, and a task holds one page regardless of duplicates or cluster skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2

from costloom.llm.arrays import (
    arrays_from_bytes,
    arrays_to_bytes,
    first_occurrence_indices,
    factorize,
    to_list_array,
    sizes_to_offsets,
)
from costloom.llm.steps import keep, limit_arrow_batch_size

_DIGIT_BITS = 32


@dataclass(frozen=True)
class Clustering:
    """K-means result: the final ``centroids``, ``sizes`` and ``inertias``, indexed by cluster."""

    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]
    # Each vector's id, ``cluster`` and squared ``distance`` (null if it overflows int64).
    assignments: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    *,
    rounds: int = 10,
    scale: float = 1024,
    seed: int = 0,
    block_dimensions: int = 4,
    page_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Run k-means on vectors of length ``dimensions``, quantized as ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the lowest SHA-256 of ``<seed>:<id>``. Each
    iteration assigns vectors to their nearest centroid, breaking ties by lowest index, and updates
    each non-empty cluster's centroid to the floor of its mean. A final assignment pass follows.
    All arithmetic is exact at any magnitude, so results do not depend on partitioning,
    ``block_dimensions`` or ``page_rows``.

    Vectors that are null, have the wrong length, or contain null or non-finite values are dropped.
    All other rows are used, including duplicates. During initialization, null ids sort last and
    duplicate ids are ordered by vector. Other columns are ignored. With fewer than ``k`` vectors,
    the cluster count equals the vector count; empty input produces no rows.
    """
    if min(k, dimensions, block_dimensions, page_rows) < 1 or rounds < 0:
        raise ValueError("sizes must be positive, and the rounds not negative")
    limit_arrow_batch_size(vectors.sparkSession)
    is_finite = f"forall(vector, x -> x IS NOT NULL AND abs(x * {float(scale)}D) < double('inf'))"
    valid_vectors = (
        vectors.select(id_col, col(vector_col).cast("array<double>"))
        .toDF("id", "vector")
        .where(f"size(vector) = {dimensions} AND {is_finite}")
    )
    id_type = dict(valid_vectors.dtypes)["id"]

    def encode_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), page_rows):
                chunk = batch.slice(start, page_rows)
                page = SubvectorPage.encode(
                    _quantize(chunk["vector"], scale), block_dimensions
                )
                ids = to_list_array(chunk["id"], [len(chunk)])
                yield pa.record_batch({"ids": ids, "page": [page.to_bytes()]})

    pages = valid_vectors.mapInArrow(encode_pages, f"ids array<{id_type}>, page binary")
    pages = keep(pages, "clustering", wide=True)

    id_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    initial_vectors = (
        valid_vectors.orderBy(id_hash.asc_nulls_last(), "vector")
        .select("vector")
        .take(k)
    )
    centroids = _to_python_ints(
        np.floor(np.reshape(initial_vectors, (-1, dimensions)) * scale)
    )
    sums, sizes, inertias = _compute_cluster_totals(pages, centroids)
    for _ in range(rounds):
        new_centroids = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes[:, None], 1), centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sums, sizes, inertias = _compute_cluster_totals(pages, centroids)

    assignments = pages.mapInArrow(
        lambda batches: _assign_clusters(batches, centroids),
        f"id {id_type}, cluster int, distance long",
    )
    renamed_assignments = assignments.withColumnRenamed("id", id_col)
    return Clustering(
        centroids.tolist(), sizes.tolist(), inertias.tolist(), renamed_assignments
    )


class SubvectorPage(NamedTuple):
    """Vectors as ``codes[block, vector]`` into per-block dictionaries concatenated in ``entries``."""

    entries: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, block_dimensions: int) -> Self:
        """Dictionary-encode integer-valued doubles using the smallest lossless dtypes."""
        blocks = _split_subvectors(vectors + 0.0, block_dimensions)
        codes = np.array([factorize(block) for block in blocks])
        dictionaries = [
            block[first_occurrence_indices(block_codes)]
            for block, block_codes in zip(blocks, codes)
        ]
        min_dtype = np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
        entries = np.concatenate(dictionaries).astype(
            min_dtype if min_dtype.kind == "i" else np.float64
        )
        offsets = sizes_to_offsets([len(dictionary) for dictionary in dictionaries])
        return cls(entries, offsets, codes.astype(np.min_scalar_type(codes.max())))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a page produced by ``to_bytes``."""
        return cls(*arrays_from_bytes(data))

    def to_bytes(self) -> bytes:
        """Serialize the page to a single binary value."""
        return arrays_to_bytes(*self)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (lowest on ties) and squared distance."""
        dictionaries = self._dictionaries(np.abs(centroids).max())
        distances = 0
        centroid_blocks = _split_subvectors(
            centroids.astype(dictionaries[0].dtype), self.entries.shape[1]
        )
        for entries, centroid_block, codes in zip(
            dictionaries, centroid_blocks, self.codes
        ):
            squared_norms = (entries**2).sum(axis=1)[:, None] + (
                centroid_block**2
            ).sum(axis=1)
            distance_table = squared_norms - entries @ (2 * centroid_block.T)
            distances = distances + distance_table.take(codes, axis=0)
        return distances.argmin(axis=1), distances.min(axis=1)

    def sums(self, cluster_ids: np.ndarray, k: int) -> np.ndarray:
        """Return the sum of each cluster's vectors, zero-padded to a whole number of blocks."""
        block_sums = []
        for entries, codes in zip(self._dictionaries(0), self.codes):
            entry_counts = np.bincount(
                cluster_ids * len(entries) + codes, minlength=k * len(entries)
            )
            block_sums.append(entry_counts.reshape(k, -1) @ entries)
        return np.hstack(block_sums)

    def _dictionaries(self, max_magnitude: int) -> list[np.ndarray]:
        """Return each block's entries, as int64 if distances to values up to ``max_magnitude`` fit."""
        max_diff = int(np.abs(self.entries).max()) + max_magnitude
        fits_int64 = len(self.codes) * self.entries.shape[1] * max_diff**2 < 2**63
        entries = (
            self.entries.astype(np.int64)
            if fits_int64
            else _to_python_ints(self.entries)
        )
        return np.split(entries, self.offsets[1:-1])


def _quantize(vectors: pa.Array, scale: float) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy().reshape(len(vectors), -1) * scale)


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert values to arbitrary-precision Python integers to avoid overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def _split_subvectors(vectors: np.ndarray, width: int) -> np.ndarray:
    """Split vectors into subvectors indexed by ``[block, vector]``, zero-padding the last block."""
    padding = np.zeros((len(vectors), -vectors.shape[1] % width), vectors.dtype)
    return np.hstack([vectors, padding]).reshape(len(vectors), -1, width).swapaxes(0, 1)


def _compute_cluster_totals(
    pages: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign all vectors and return each cluster's vector sum, size and inertia.

    Totals may overflow 64 bits, so they are split into 32-bit digits that Spark sums separately.
    """
    k, dimensions = centroids.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_totals = np.zeros((k, dimensions + 2), object)
        for batch in batches:
            for page in map(SubvectorPage.from_bytes, batch["page"].to_pylist()):
                cluster_ids, distances = page.nearest(centroids)
                partition_totals[:, :-2] += page.sums(cluster_ids, k)[
                    :, :dimensions
                ].astype(object)
                partition_totals[:, -2] += np.bincount(cluster_ids, minlength=k).astype(
                    object
                )
                np.add.at(
                    partition_totals[:, -1], cluster_ids, distances.astype(object)
                )
        cells, shift = np.flatnonzero(partition_totals), 0
        remaining = partition_totals.ravel()[cells]
        while len(cells):
            carry = (remaining + 2 ** (_DIGIT_BITS - 1)) >> _DIGIT_BITS
            digits = (remaining - (carry << _DIGIT_BITS)).astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "shift": [shift] * len(cells), "digit": digits}
            )
            cells = cells[carry != 0]
            remaining = carry[carry != 0]
            shift = shift + _DIGIT_BITS

    partial_sums = pages.select("page").mapInArrow(
        aggregate_partition, "cell long, shift long, digit long"
    )
    totals = np.zeros((k, dimensions + 2), object)
    for cell, shift, digit in (
        partial_sums.groupBy("cell", "shift").sum("digit").collect()
    ):
        totals.flat[cell] += digit << shift
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _assign_clusters(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, page_bytes in zip(batch["ids"], batch["page"].to_pylist()):
            cluster_ids, distances = SubvectorPage.from_bytes(page_bytes).nearest(
                centroids
            )
            overflow_mask = distances > 2**63 - 1
            nullable_distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            columns = [ids.values, cluster_ids.astype(np.int32), nullable_distances]
            yield pa.record_batch(columns, ["id", "cluster", "distance"])
