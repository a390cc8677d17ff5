"""Mix data sources to target weights in fixed-size token blocks.

Tokens are delimited by ASCII whitespace. Each source's documents are concatenated in a seeded
order and split into blocks. Each output shard samples its per-source block counts from a
multinomial distribution. A source's blocks are reshuffled every epoch and assigned to output slots
without replacement, so no block repeats until all others have been used. Slots are then joined to
their blocks by block index.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    rtrim,
    struct,
    transform,
    when,
    xxhash64,
)

from costloom.llm.arrays import (
    pack_texts,
    positions_within_groups,
    splitmix64,
    find_word_starts,
)
from costloom.llm.steps import (
    compact_partitions,
    keep,
    let,
    apply_text_udf,
    restore_input_columns,
)

Source = str | None
# Weights by source, or a function from the sorted sources (null last) to their weights.
Weights = Mapping[Source, float] | Callable[[list[Source]], Iterable[float]]

# One row per source is collected and broadcast; exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

_DOCS_PER_RUN = 200
_MAX_RUNS = 1 << 20
_SHARDS_PER_TASK = 64
_SLOTS = (
    "shard long, position long, source_no long, epoch long, block long, length long"
)


@dataclass(frozen=True)
class Mix:
    """A sampled data mixture, readable as blocks, documents or per-row usage statistics."""

    # The input columns as a ``row`` struct, keyed by ``row_id``.
    rows: DataFrame
    # Each row's token count (``size``), source statistics and token ``offset`` within its source.
    layout: DataFrame
    # The ``block`` assigned to each ``position`` of each ``shard``, and its ``length``.
    slots: DataFrame
    block_tokens: int
    text_col: str

    def usage(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, ``target`` and tokens ``taken``."""
        sampled = (
            self._pieces().groupBy("row_id").agg(expr("sum(stop - start) AS taken"))
        )
        stats = self.layout.join(sampled, "row_id", "left").fillna({"taken": 0})
        return restore_input_columns(
            self.rows.join(stats, "row_id"), "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return training blocks: ``shard``, ``position``, ``source``, ``epoch`` and ``tokens``.

        A block is partial only when its source ends or reaches its token target.
        """
        slot_cols = ["shard", "position", "source", "epoch"]
        spans = collect_list(struct(*slot_cols, "offset", "start", "stop")).alias(
            "pieces"
        )

        def attach_tokens(words: Column) -> Column:
            return transform(
                "pieces",
                lambda span: span.withField("tokens", _slice_span(words, span)),
            )

        return (
            self.rows.join(self._pieces().groupBy("row_id").agg(spans), "row_id")
            .select(inline(let(self._words(r"\S+"), attach_tokens)))
            .groupBy(*slot_cols)
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(offset, tokens))).tokens) AS tokens"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per sampled document and epoch.

        Fully sampled texts are unchanged. Other texts are trimmed to the sampled tokens.
        """
        ranges = (
            self._pieces()
            .groupBy("row_id", "epoch")
            .agg(
                expr("sum(stop - start) = max(size) AS is_whole"),
                expr("sort_array(collect_list(struct(start, stop))) AS ranges"),
            )
        )

        def concat_spans(words: Column) -> Column:
            return array_join(
                flatten(transform("ranges", lambda r: _slice_span(words, r))), ""
            )

        full_text = when(col("is_whole"), col("row")[self.text_col])
        text = full_text.otherwise(rtrim(let(self._words(r"\S+\s*"), concat_spans)))
        updated_row = col("row").withField(f"`{self.text_col}`", text)
        return restore_input_columns(
            self.rows.join(ranges, "row_id").select(updated_row.alias("row"))
        )

    def _words(self, pattern: str) -> Column:
        return regexp_extract_all(col("row")[self.text_col], lit(pattern), 0)

    def _pieces(self) -> DataFrame:
        """Join slots to blocks to get each slot's token span (``start`` to ``stop``) per row."""
        width = self.block_tokens
        blocks_expr = (
            f"explode(sequence(offset DIV {width}, (offset + size - 1) DIV {width}))"
        )
        return (
            self.layout.where("size > 0")
            .withColumn("block", expr(blocks_expr))
            .join(self.slots, ["source_no", "block"])
            .withColumn("start", expr(f"greatest(block * {width} - offset, 0)"))
            .withColumn("stop", expr(f"least(block * {width} + length - offset, size)"))
            .where("start < stop")
        )


def _slice_span(words: Column, span: Column) -> Column:
    return F.slice(words, span["start"] + 1, span["stop"] - span["start"])


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> Mix:
    """Sample ``total_share`` of all tokens, split across sources by ``allocate_token_targets``.

    Each source meets its target to the nearest token, and no token is used more than
    ``max_epochs`` times. The result depends on the seed and the rows, not on row order or
    partitioning. Only the columns in ``carry`` are retained; ``blocks`` and ``documents`` require
    the text column to be among them.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or blank
    texts have size 0, and long texts span multiple blocks. Rows are not deduplicated by id, and
    empty input yields an empty mixture. Columns added by ``Mix`` overwrite input columns with the
    same name.
    """
    if min(block_tokens, shard_blocks, max_epochs) < 1 or total_share < 0:
        raise ValueError(
            "sizes and epochs must be positive, and the share not negative"
        )
    spark = docs.sparkSession
    rows = keep(
        docs.select(
            struct(*carry).alias("row"),
            col(source_col).cast("string").alias("source"),
            xxhash64(lit(seed), id_col, text_col).alias("lot"),
            apply_text_udf(_count_words, text_col, "long").alias("size"),
        ).withColumn("row_id", monotonically_increasing_id()),
        "mix",
    )
    sources = _build_source_table(rows, weights, total_share, max_epochs)
    layout = keep(
        compact_partitions(
            _add_source_offsets(rows.drop("row"), spark.createDataFrame(sources))
        ),
        "mix",
    )

    tokens = np.rint(sources["target"].to_numpy()).astype(np.int64)
    sampler = _ShardSampler(
        sources["source_size"].to_numpy(), tokens, block_tokens, shard_blocks, seed
    )
    slots = spark.range(0, sampler.tasks, numPartitions=sampler.tasks).mapInArrow(
        sampler.slots, _SLOTS
    )
    return Mix(
        rows.select("row_id", "row"),
        layout,
        slots.hint("merge"),
        block_tokens,
        text_col,
    )


def allocate_token_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Split ``total`` by weight, capping sources at ``max_epochs`` and redistributing the rest."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    targets = [0.0] * len(sizes)
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    tokens_left = Fraction(total)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            tokens_left * shares[source] / weight_left, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        tokens_left = tokens_left - target
        weight_left = weight_left - shares[source]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network with cycle walking (reapplied until the result is in range), so no lookup
    table is needed.
    """
    half_bits = np.ceil(np.log2(sizes + 1) / 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        high = result[pending] >> bits
        low = result[pending] & mask
        for round_idx in range(4):
            high, low = low, high ^ (splitmix64(low ^ keys[pending], round_idx) & mask)
        result[pending] = high << bits | low
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = pack_texts(texts)
    return pa.array(np.diff(np.searchsorted(find_word_starts(data, offsets), offsets)))


def _build_source_table(
    df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> pa.Table:
    stats = df.groupBy("source").agg(F.sum("size"), count("*")).take(MAX_SOURCES + 1)
    if len(stats) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[field] for row in stats] for field in range(3))
    weights_by_name = dict(zip(names, weights(names))) if callable(weights) else weights
    source_weights = [weights_by_name.get(name, 0) for name in names]
    targets = allocate_token_targets(
        sizes, source_weights, share * sum(sizes), max_epochs
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "runs": np.minimum(
                np.array(counts, np.int64) // _DOCS_PER_RUN + 1, _MAX_RUNS
            ),
        }
    )


def _add_source_offsets(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's token offset within its source.

    The prefix sum is computed over hash buckets (``run``) to avoid processing an entire source in
    a single task.
    """
    bucketed = (
        df.join(broadcast(sources), df["source"].eqNullSafe(sources["source"]))
        .drop(sources["source"])
        .withColumn("run", pmod("lot", "runs"))
    )

    def sum_preceding_sizes(keys: list[str], order_cols: list[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_keys = ["source_no", "run"]
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys, sum_preceding_sizes(["source_no"], ["run"]).alias("run_start")
        )
    )
    offset = col("run_start") + sum_preceding_sizes(bucket_keys, ["lot", "row_id"])
    return bucketed.join(bucket_offsets, bucket_keys).select(
        "row_id",
        "source",
        "source_no",
        "size",
        "source_size",
        "target",
        offset.alias("offset"),
    )


class _ShardSampler:
    """Assigns blocks to shards, splitting each source's slot quota evenly across tasks."""

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        block_tokens: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self.sizes = sizes
        self.tokens = tokens
        self.seed = seed
        self.block_tokens = block_tokens
        self.shard_blocks = shard_blocks
        self.blocks = -(-sizes // block_tokens)
        epochs, remainder = np.divmod(tokens, np.maximum(sizes, 1))
        self.quotas = epochs * self.blocks - (-remainder // block_tokens)
        self.tasks = max(1, ceil(self.quotas.sum() / (shard_blocks * _SHARDS_PER_TASK)))

    def slots(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch["id"].to_pylist()):
            rng = np.random.default_rng([self.seed, task])
            next_slot = self.quotas * task // self.tasks
            end_slot = self.quotas * (task + 1) // self.tasks
            for shard_idx in range(
                ceil((end_slot - next_slot).sum() / self.shard_blocks)
            ):
                counts = self._source_counts(rng, end_slot - next_slot)
                sources = np.repeat(np.arange(len(counts)), counts)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(sources), shard_idx * self.tasks + task),
                        "position": rng.permutation(len(sources)),
                        "source_no": sources,
                        **self._blocks_of(
                            sources,
                            next_slot[sources] + positions_within_groups(counts),
                        ),
                    }
                )
                next_slot += counts

    def _source_counts(
        self, rng: np.random.Generator, quotas: np.ndarray
    ) -> np.ndarray:
        """Sample one shard's block counts from a multinomial weighted by remaining source quota."""
        counts = np.zeros_like(quotas)
        while unfilled := min(self.shard_blocks, quotas.sum()) - counts.sum():
            remaining = quotas - counts
            counts += np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        return counts

    def _blocks_of(
        self, sources: np.ndarray, slots: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map slots to blocks. A source's final partial block stays last to keep totals exact."""
        sizes = self.sizes[sources]
        width = self.block_tokens
        epochs, positions = np.divmod(slots, self.blocks[sources])
        keys = splitmix64(splitmix64(sources, self.seed) + epochs.astype(np.uint64))
        blocks = positions.copy()
        is_full = positions < sizes // width
        blocks[is_full] = permute(
            positions[is_full], sizes[is_full] // width, keys[is_full]
        )
        epoch_tokens = np.minimum(sizes, self.tokens[sources] - epochs * sizes)
        lengths = np.minimum(width, epoch_tokens - positions * width)
        return {"epoch": epochs, "block": blocks, "length": lengths}
