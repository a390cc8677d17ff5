"""Tests for source mixing: token targets, permutations, and the block, document and usage outputs."""

from collections import Counter

import numpy as np
import pytest

from costloom.llm import mixing
from costloom.llm.arrays import splitmix64
from costloom.llm.mixing import mix_sources, permute, allocate_token_targets
from costloom.llm.queries import source_mix
from tests.llm.support import documents, records, load_sample_rows, words_of
from tests.support import get_data_folder

WEIGHTS = {"big": 1, "small": 5, None: 2}
SETTINGS = {"block_tokens": 16, "shard_blocks": 8}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which each word encodes its document ID and position."""
    sizes = [0, 1, 15, 16, 17, 5000, *range(400)]
    sources = ["big"] * 6 + ["small"] * 20 + ["unweighted"] * 10
    sources += [None, "big", "big"] * 123 + [None]
    texts = [
        " \n".join(f"{doc_id}:{pos}" for pos in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    return documents(
        spark, [None, *texts[1:]], source=sources, size=["mine"] * len(sizes)
    )


def test_redistributes_excess_tokens_until_no_source_exceeds_its_cap():
    assert allocate_token_targets([10, 40, 950], [5, 2, 1], 1000, 3) == [30, 120, 850]
    assert allocate_token_targets([10, 500, 490], [2, 1, 1], 1000, 3) == [30, 485, 485]
    assert allocate_token_targets([0, 10, 90], [1, 1, 0], 100, 3) == [0, 30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutations_contain_each_index_once(size):
    indexes = np.arange(size)
    sizes = np.full(size, size)
    perm_a, perm_b = (
        permute(indexes, sizes, np.full(size, key, np.uint64)) for key in (77, 123456)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(indexes)
    assert size < 16 or list(perm_a) != list(perm_b)


def test_blocks_documents_and_usage_are_consistent(corpus):
    mix = mix_sources(corpus, WEIGHTS, **SETTINGS)
    usage = records(mix.usage())
    blocks = records(mix.blocks())
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    assert token_counts == Counter(
        word for row in records(mix.documents()) for word in words_of(row["text"])
    )
    assert max(token_counts.values()) == 3

    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert len(usage) == corpus.count()
    assert all(row["taken"] == tokens_per_doc[row["doc_id"]] for row in usage)
    for source in [*WEIGHTS, "unweighted"]:
        source_rows = [row for row in usage if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
        assert sum(row["size"] for row in source_rows) == source_rows[0]["source_size"]

    assert len({(block["shard"], block["position"]) for block in blocks}) == len(blocks)
    assert max(Counter(block["shard"] for block in blocks).values()) == 8
    partial_block_counts = Counter(
        (row["source"], row["epoch"]) for row in blocks if len(row["tokens"]) != 16
    )
    assert max(partial_block_counts.values()) == 1
    assert mix.documents().columns == corpus.columns


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def get_sampled_counts(docs, seed):
        usage_df = mix_sources(docs, WEIGHTS, seed=seed, **SETTINGS).usage()
        return [row["taken"] for row in records(usage_df, "doc_id")]

    assert (
        get_sampled_counts(corpus, 0)
        == get_sampled_counts(corpus.repartition(5), 0)
        != get_sampled_counts(corpus, 1)
    )


def test_handles_duplicate_rows_and_blank_or_empty_input(spark):
    duplicates_df = documents(spark, ["a b c"] * 3, [1, 1, None], source=["s"] * 3)
    assert [
        row["taken"] for row in records(mix_sources(duplicates_df, {"s": 1}).usage())
    ] == [3, 3, 3]
    blank_mix = mix_sources(documents(spark, [None, " "], source=["s", None]), {"s": 1})
    assert [(row["target"], row["taken"]) for row in records(blank_mix.usage())] == [
        (0, 0)
    ] * 2
    assert mix_sources(duplicates_df.limit(0), {"s": 1}).blocks().count() == 0


def test_sample_corpus_mix_meets_token_targets(spark):
    rows = records(source_mix(spark, get_data_folder("sf0.01")), "doc_id")
    sizes = [
        len(words_of(doc["text"])) for doc in load_sample_rows("sf0.01", "documents")
    ]
    assert [row["size"] for row in rows] == sizes
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    targets = dict(sorted((row["source"], row["target"]) for row in rows))
    assert sum(targets.values()) == pytest.approx(sum(sizes))
    assert (
        targets["src0"] / 5
        == pytest.approx(targets["src1"] / 2)
        == pytest.approx(targets["src10"])
    )
    for source, target in targets.items():
        assert sum(row["taken"] for row in rows if row["source"] == source) == round(
            target
        )


def test_blocks_match_sequential_sampling_reference(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "_SHARDS_PER_TASK", 10_000)
    mix = mix_sources(corpus, WEIGHTS, **SETTINGS)
    layout_rows = records(mix.rows.join(mix.layout, "row_id"), "source_no", "offset")
    sources = list(dict.fromkeys(row["source"] for row in layout_rows))
    queues = []
    for source_no, source in enumerate(sources):
        source_rows = [row for row in layout_rows if row["source"] == source]
        words = [word for row in source_rows for word in words_of(row["row"]["text"])]
        n_full_blocks, remaining_tokens, queue = (
            len(words) // 16,
            round(source_rows[0]["target"]),
            [],
        )
        for epoch in range(3):
            key = splitmix64(splitmix64(np.array([source_no]), 0) + np.uint64(epoch))
            order = permute(
                np.arange(n_full_blocks),
                np.full(n_full_blocks, n_full_blocks),
                key.repeat(n_full_blocks),
            )
            for block in [*order, n_full_blocks]:
                if tokens := words[16 * block : 16 * block + min(16, remaining_tokens)]:
                    queue.append((source, epoch, tokens))
                    remaining_tokens -= len(tokens)
        queues.append(queue)

    rng, expected = np.random.default_rng([0, 0]), []
    while any(queues):
        sampled_blocks = [[] for _ in queues]
        while any(queues) and (free_slots := 8 - sum(map(len, sampled_blocks))):
            queue_sizes = np.array([len(queue) for queue in queues])
            counts = rng.multinomial(
                min(free_slots, sum(queue_sizes)), queue_sizes / sum(queue_sizes)
            )
            for source_no, count in enumerate(counts):
                sampled_blocks[source_no] += queues[source_no][:count]
                del queues[source_no][:count]
        shard, blocks = len(expected) // 8, sum(sampled_blocks, [])
        expected += [
            (shard, pos, *block)
            for pos, block in zip(rng.permutation(len(blocks)), blocks)
        ]
    actual = [tuple(row.values()) for row in records(mix.blocks(), "shard", "position")]
    assert actual == sorted(expected, key=lambda row: row[:2])
