"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple token orders.

Under any global token order, two similar sets must share several tokens in their prefixes.
Candidate pairs are generated under one order, filtered by prefix overlap under each of the others,
and then verified against the actual words (Rong et al., TKDE 2013).

Texts generated from the same template share prefix tokens under every order, so pairs are also
pruned with an exact bitmap bound. The candidate join applies it to short bitmap signatures
(``outline``) before emitting a row. It is applied again to the full bitmaps, along with the
remaining prefix filters, before any text is fetched.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the
shingle size yields a single shingle of all its words. A null or blank text has no shingles and
matches nothing. Identical sets are deduplicated before the join, so duplicates add no join cost.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    get,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from costloom.llm.components import label_components
from costloom.llm.shingles import SIGNATURE_WORDS, Shingler, frequency_classes
from costloom.llm.steps import (
    ROW_KEY,
    Materializer,
    compact_partitions,
    keep,
    limit_arrow_batch_size,
    select_most_frequent,
    apply_text_udf,
    row_key,
    get_shuffle_partitions,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from costloom.llm.tally import ENTRIES, HashCounter, distribute_groups_round_robin
from costloom.operators.skew import lookup_join

# Maximum number of shingles assigned a frequency class, in a broadcast of at most 16 MiB.
# This only affects performance, not results.
_RANKED_SHINGLES = 1_000_000
_SHORT_LIST = 32
# A posting list shard holds half the average number of postings per task, clamped to these bounds.
_FEWEST_PER_PART, _POSTINGS_PER_PART = 16, 1_000
_BYTES_PER_WORD = 6
_PART = ["token", "part"]
_WITHIN_REACH = "size <= other.reach AND other.size <= reach"


class JaccardJoinResult(NamedTuple):
    """The complete join result, without expanding exact duplicates into pairs."""

    # One row per input row: its id, ``n_shingles`` and ``representative`` (its set's minimum id).
    members: DataFrame
    # One row per similar pair of sets: representatives ``a`` and ``b``, ``n_common``, ``n_union``.
    pairs: DataFrame


def jaccard_self_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    Large near-duplicate clusters produce a quadratic number of pairs; ``jaccard_components`` avoids
    enumerating them.
    """
    with workspace(docs.sparkSession, "jaccard") as materialize:
        join = _JaccardSelfJoin(
            docs,
            id_col,
            text_col,
            _build_shingler(shingle_words, threshold),
            orders,
            materialize,
        )
        singleton_postings = join.postings.withColumn("component", col("node"))
        pairs = join.verified(_distinct_pairs(join.meetings(singleton_postings))).where(
            "is_link"
        )
        for side, other_side in ("ab", "ba"):
            ids = join.sets.selectExpr(f"node AS {side}", f"first.id AS id_{side}")
            pairs = lookup_join(pairs, ids, [side], spread_by=[other_side])
        pairs = pairs.selectExpr(
            "if(id_b < id_a, id_b, id_a) AS a",
            "if(id_b < id_a, id_a, id_b) AS b",
            *("n_common", "n_union"),
        )
        members = _select_row_labels(
            join.with_first(join.sets), id_col, "representative"
        )
        return JaccardJoinResult(keep(members, "jaccard"), keep(pairs, "jaccard"))


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    ``threshold`` is inclusive. Rows are matched on text alone, regardless of its length, so ids may
    be duplicated or null; a component with only null ids has a null ``component_id``. Other columns
    are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession, "jaccard") as materialize:
        join = _JaccardSelfJoin(
            docs,
            id_col,
            text_col,
            _build_shingler(shingle_words, threshold),
            orders,
            materialize,
        )
        components = _select_row_labels(
            join.with_first(join.groups()), id_col, "component_id"
        )
        return keep(compact_partitions(components), "jaccard")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    orders: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each of the ``jaccard_components``.

    Null ids sort last, and ties are broken by a hash of the text. Rows with no words are all
    retained, except that rows with the same id and text are always deduplicated.
    """
    with workspace(docs.sparkSession, "jaccard") as materialize:
        join = _JaccardSelfJoin(
            docs,
            id_col,
            text_col,
            _build_shingler(shingle_words, threshold),
            orders,
            materialize,
        )
        blank_keys = join.rows.where("size = 0").select(*ROW_KEY)
        representative_keys = join.groups().select(
            *(f"first.{name}" for name in ROW_KEY)
        )
        retained_keys = keep(
            compact_partitions(representative_keys.union(blank_keys).distinct()),
            "jaccard",
        )
    keyed_docs = nest_input_columns(docs, **row_key(id_col, text_col)).dropDuplicates(
        ROW_KEY
    )
    return restore_input_columns(keyed_docs.join(retained_keys, ROW_KEY))


def _build_shingler(shingle_words: int, threshold: float) -> Shingler:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must be in (0, 1]")
    return Shingler(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


def _select_row_labels(df: DataFrame, id_col: str, name: str) -> DataFrame:
    min_id = coalesce("first.id", "id")
    return df.select(
        col("id").alias(id_col), expr("size AS n_shingles"), min_id.alias(name)
    )


class _JaccardSelfJoin:
    """The materialized stages of one self-join. Each distinct shingle set is a ``node``."""

    def __init__(
        self,
        docs: DataFrame,
        id_col: str,
        text_col: str,
        shingler: Shingler,
        orders: int,
        materialize: Materializer,
    ) -> None:
        if orders < 2:
            raise ValueError("the filter needs at least two orders")
        self.shingler, self.store = shingler, materialize
        texts = nest_input_columns(
            docs, id=id_col, text=text_col, **row_key(id_col, text_col)
        ).drop("row")
        freq_classes = self._count_shingles(texts)

        signature = apply_text_udf(
            lambda batch: shingler.signatures(batch, freq_classes.value),
            "text",
            "digest binary, size long, min_shared long, prefix array<long>",
        )
        self.rows = materialize(
            texts.withColumn("signature", signature).select(
                "id", *ROW_KEY, "signature.*"
            )
        )
        representative = F.min(
            struct(expr("id IS NULL AS unnamed"), "id", *ROW_KEY)
        ).alias("first")
        self.sets = materialize(
            self.rows.where("size > 0")
            .groupBy("digest", "size", "min_shared")
            .agg(representative, first("prefix").alias("prefix"))
            .withColumn("node", monotonically_increasing_id())
        )
        self.postings = _split_posting_lists(
            materialize(compact_partitions(self._shared_postings()))
        )

        filters = apply_text_udf(
            lambda batch: shingler.filters(batch, freq_classes.value, orders - 1),
            "text",
            "outline array<long>, bitmap array<long>, prefixes array<array<long>>",
        )
        candidate_sets = self.sets.join(
            self.postings.select("node").distinct(), "node"
        ).select("node", "size", "min_shared", *(f"first.{name}" for name in ROW_KEY))
        self.details = materialize(
            texts.join(candidate_sets, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .withColumn("filters", filters)
            .selectExpr(
                *("node", "text", "filters.outline"),
                "struct(size, min_shared, filters.bitmap, filters.prefixes) AS filters",
            )
        )

    def _count_shingles(self, texts: DataFrame) -> Broadcast:
        """Compute shingle document frequencies and broadcast them as frequency classes."""
        spark = texts.sparkSession
        shingler = self.shingler
        limit_arrow_batch_size(spark)
        num_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        counter = HashCounter.of_about(
            spark, num_bytes // _BYTES_PER_WORD, ceiling=2**16 - 1
        )

        def emit_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hashes in (shingler.hashes(batch["text"]) for batch in batches):
                yield from counter.entries(
                    hashes, np.ones(len(hashes), bool)
                ).to_batches()

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            tokens, totals = counter.totals(bucket)
            counts = pa.table(
                {"low_bits": tokens.view(np.int32), "count": totals[:, 0]}
            )
            return counts.filter(totals[:, 0] > 1)

        entries = distribute_groups_round_robin(
            texts.select("text").mapInArrow(emit_entries, ENTRIES), "bucket"
        )
        counts = entries.groupBy("bucket").applyInArrow(
            aggregate_bucket, "low_bits int, count long"
        )
        top_shingles = (
            select_most_frequent(self.store(counts), _RANKED_SHINGLES)
            .selectExpr("low_bits", "tinyint(log2(count)) AS level")
            .toArrow()
        )
        freq_classes = frequency_classes(
            top_shingles["low_bits"].to_numpy(), top_shingles["level"].to_numpy()
        )
        return spark.sparkContext.broadcast(freq_classes)

    def _shared_postings(self) -> DataFrame:
        """Return postings for the first order's prefix tokens that can produce a candidate pair.

        A set with fewer than ``min_shared`` shared tokens has no match. If it has fewer than that
        in long posting lists, all its matches also share a short list with it, so common
        boilerplate lines never generate pairs.

        ``place`` counts the earlier tokens that another set must lack if the pair is first found at
        this token, and ``reach`` is the maximum size at which such a set can still match.
        """
        numerator, denominator = self.shingler.threshold.as_integer_ratio()
        postings = self.sets.selectExpr(
            "node", "size", "min_shared", "posexplode(prefix) AS (place, token)"
        )
        token_stats = (
            postings.groupBy("token")
            .agg(count("*").alias("n_sets"), F.min("size").alias("smallest"))
            .where("n_sets > 1")
        )
        node_window = Window.partitionBy("node")
        is_long = col("n_sets") > _SHORT_LIST
        ordered_window = node_window.orderBy("place")
        num_shared = when(is_long, count_if(is_long).over(node_window)).otherwise(
            count("*").over(node_window)
        )
        num_skipped = when(is_long, 0).otherwise(count_if(is_long).over(ordered_window))
        return (
            lookup_join(postings, token_stats, ["token"], spread_by=["node"])
            .withColumns({"n_shared": num_shared, "place": col("place") - num_skipped})
            .withColumn(
                "reach",
                expr(
                    f"(size - place) * {numerator + denominator} DIV {numerator} - size"
                ),
            )
            .where("n_shared >= min_shared")
            .where(f"reach >= smallest AND reach * {denominator} >= size * {numerator}")
            .select("token", "n_sets", "node", "size", "place", "reach")
        )

    def groups(self) -> DataFrame:
        """Return each set's ``digest`` with its component's representative row (``first``).

        Each set is first compared only with the heads of its posting lists, and then with its
        nearest candidate in another component. This connects a near-duplicate cluster in linear
        time. The final pass verifies all candidate pairs that are still in different components.
        """

        def verify_new_pairs(candidates: DataFrame) -> DataFrame:
            return self.verified(
                _distinct_pairs(candidates).join(verified_pairs, ["a", "b"], "anti")
            )

        verified_pairs = self.verified(_distinct_pairs(_join_list_heads(self.postings)))
        cross_component_pairs = self.meetings(
            self._with_component(self.postings, verified_pairs)
        )
        nearest_pairs = cross_component_pairs.groupBy("node").agg(
            min_by("partner", "distance").alias("partner")
        )
        verified_pairs = verified_pairs.union(verify_new_pairs(nearest_pairs))
        verified_pairs = verified_pairs.union(
            verify_new_pairs(
                self.meetings(self._with_component(self.postings, verified_pairs))
            )
        )
        sets = self._with_component(
            self.sets.select("node", "digest", "first"), verified_pairs
        )
        representatives = sets.groupBy("component").agg(F.min("first").alias("first"))
        return lookup_join(
            sets.drop("first"), representatives, ["component"], spread_by=["node"]
        )

    def with_first(self, sets: DataFrame) -> DataFrame:
        """Left-join each input row to its representative (``first``) in ``sets`` on ``digest``."""
        representatives = sets.select("digest", "first")
        return lookup_join(
            self.rows, representatives, ["digest"], "left", spread_by=ROW_KEY
        )

    def _with_component(self, df: DataFrame, verified_pairs: DataFrame) -> DataFrame:
        labelled = df.join(
            label_components(verified_pairs.where("is_link"), self.store),
            "node",
            "left",
        )
        return self.store(
            labelled.withColumn("component", coalesce("component", "node"))
        )

    def meetings(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs ``(node, partner)`` that share a posting list.

        At least one set in each pair is outside the list's ``main`` component (that of its head),
        so only those sets are replicated to probe every shard of the list. ``distance`` is the
        Hamming distance between the two ``outline`` signatures.
        """
        exploded_shards = expr("explode(sequence(0, parts - 1))")
        main_components = (
            postings.groupBy("token", "parts")
            .agg(
                expr("min(struct(place, node, component)).component AS main"),
                expr("min(component) < max(component) AS is_mixed"),
            )
            .where("is_mixed")
            .select("token", exploded_shards.alias("part"), "main")
        )
        word_cols = [f"word{i}" for i in range(SIGNATURE_WORDS)]
        signatures = self.details.select(
            "node", *(get("outline", i) for i in range(len(word_cols)))
        )
        signatures = signatures.toDF("node", *word_cols).hint("merge")
        mixed_postings = postings.join(main_components, _PART).join(signatures, "node")
        other_postings = mixed_postings.select(
            *_PART,
            struct("node", "component", "size", "reach", *word_cols).alias("other"),
        )
        distance_sql = " + ".join(
            f"bit_count({word_col} ^ other.{word_col})" for word_col in word_cols
        )
        return (
            mixed_postings.where("component != main")
            .withColumn("part", exploded_shards)
            .join(other_postings.hint("merge"), _PART)
            .where("other.component = main OR other.component < component")
            .where(
                f"{_WITHIN_REACH} AND {self._may_match(distance_sql, 'size + other.size')}"
            )
            .selectExpr("node", "other.node AS partner", f"{distance_sql} AS distance")
        )

    def _may_match(self, distance_sql: str, total_size_sql: str) -> str:
        """Build a SQL predicate for whether two sets can still meet the similarity threshold.

        ``distance_sql`` is a lower bound on the size of their symmetric difference.
        """
        numerator, denominator = self.shingler.threshold.as_integer_ratio()
        return f"({distance_sql}) * {denominator + numerator}L <= ({total_size_sql}) * {denominator - numerator}L"

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Apply the bitmap and remaining prefix filters, then compute the exact ``is_link``."""
        shingler = self.shingler
        numerator, denominator = shingler.threshold.as_integer_ratio()
        width_sql = "least(size(filters_a.bitmap), size(filters_b.bitmap))"
        folded_xor_sql = " ^ ".join(
            f"aggregate(sequence(i, size({bitmap_col}) - 1, {width_sql}), 0L, (bits, j) -> bits ^ {bitmap_col}[j])"
            for bitmap_col in ("filters_a.bitmap", "filters_b.bitmap")
        )
        distance_sql = f"aggregate(sequence(0, {width_sql} - 1), 0L, (sum, i) -> sum + bit_count({folded_xor_sql}))"
        prefix_overlap_sql = """array_min(zip_with(
            filters_a.prefixes, filters_b.prefixes, (x, y) -> size(array_intersect(x, y))))"""
        filtered_pairs = (
            self._with_both(candidates, "filters")
            .where(self._may_match(distance_sql, "filters_a.size + filters_b.size"))
            .where(
                f"{prefix_overlap_sql} >= greatest(filters_a.min_shared, filters_b.min_shared)"
            )
        )

        @arrow_udf("n_common long, n_union long")
        def compute_overlap(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            return shingler.overlaps(texts_a, texts_b)

        verified_pairs = (
            self._with_both(filtered_pairs, "text")
            .withColumn(
                "overlap", compute_overlap.asNondeterministic()("text_a", "text_b")
            )
            .select("a", "b", "overlap.*")
            .withColumn(
                "is_link", expr(f"{denominator} * n_common >= {numerator} * n_union")
            )
        )
        return self.store(compact_partitions(verified_pairs))

    def _with_both(self, pairs: DataFrame, detail_col: str) -> DataFrame:
        """Look up ``detail_col`` for both sides of each pair.

        Uses a single join so that Spark can split skewed partitions.
        """
        endpoints = pairs.selectExpr("a", "b", "explode(array(a, b)) AS node").hint(
            "merge"
        )
        joined = endpoints.join(self.details.select("node", detail_col), "node")
        agg_exprs = (
            f"first({detail_col}) FILTER (WHERE node = {side}) AS {detail_col}_{side}"
            for side in "ab"
        )
        return joined.groupBy("a", "b").agg(*map(expr, agg_exprs))


def _split_posting_lists(postings: DataFrame) -> DataFrame:
    """Hash-partition each long list in the materialized postings into ``parts`` shards."""
    target_size = postings.count() // (
        2 * get_shuffle_partitions(postings.sparkSession)
    )
    shard_size = min(max(target_size, _FEWEST_PER_PART), _POSTINGS_PER_PART)
    return (
        postings.withColumn("parts", ceil(col("n_sets") / shard_size))
        .withColumn("part", pmod(xxhash64("token", "node"), "parts"))
        .drop("n_sets")
    )


def _join_list_heads(postings: DataFrame) -> DataFrame:
    """Pair each set with its posting list shard's head: the set with the fewest rarer tokens."""
    head = F.min(struct("place", "node", "size", "reach")).over(
        Window.partitionBy(*_PART)
    )
    candidates = postings.withColumn("other", head).where(
        f"node != other.node AND {_WITHIN_REACH}"
    )
    return candidates.selectExpr("node", "other.node AS partner")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "least(node, partner) AS a", "greatest(node, partner) AS b"
    ).distinct()
