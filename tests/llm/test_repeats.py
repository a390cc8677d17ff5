"""Test suffix sorting and repeated substring removal against brute force."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, when

from costloom.llm import repeats
from costloom.llm.queries import repeated_passages
from costloom.llm.repeats import remove_repeated_substrings
from costloom.llm.steps import row_key
from costloom.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    documents,
    generate_text,
    records,
    find_repeated_spans,
    load_sample_rows,
)
from tests.support import get_data_folder


def between(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    offsets = [0, *(offset for span in spans for offset in span), None]
    return [
        (text or "").encode()[start:stop]
        for start, stop in zip(offsets[::2], offsets[1::2])
    ]


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = records(
        remove_repeated_substrings(documents(spark, texts), min_length, **options),
        "doc_id",
    )
    for text, spans, row in zip(
        texts, find_repeated_spans(texts, min_length), rows, strict=True
    ):
        assert [(span["start"], span["stop"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == b"".join(between(text, spans))
        assert row["kept_text"] == "".join(
            p.decode(errors="ignore") for p in between(text, spans)
        )


@pytest.mark.parametrize("options", [{}, {"bases": [0, 1, 0x9E3779B97F4A7C13]}])
def test_suffix_sort_handles_hash_collisions(options):
    rng = np.random.default_rng(0)
    group_sizes = np.array([1, 2, 3, 300, 17, 64])
    suffixes = rng.choice(
        np.array([0, 1, 255], np.uint8), (group_sizes.sum(), 13), p=[0.8, 0.1, 0.1]
    )
    lengths = rng.integers(0, 13, group_sizes.sum())
    order, lcp = sort_suffixes(suffixes, lengths, group_sizes, **options)
    strings = [bytes(row[:length]) for row, length in zip(suffixes, lengths)]
    for indices in np.split(np.arange(len(order)), np.cumsum(group_sizes)[:-1]):
        expected = sorted(strings[i] for i in indices)
        assert [strings[i] for i in order[indices]] == expected
        assert list(lcp[indices]) == [
            -1,
            *(len(commonprefix(p)) for p in zip(expected, expected[1:])),
        ]
    with pytest.raises(ArithmeticError):
        sort_suffixes(suffixes, lengths, group_sizes, bases=[0])


def test_edge_cases_match_brute_force(spark):
    at_limit, below_limit, split_text = (
        generate_text(seed, 90).replace("é", "e") for seed in range(3)
    )
    texts = [
        *(None, "", "tiny", "tiny"),
        *(
            f"A{at_limit[:200]}B",
            f"C{at_limit[:200]}D",
            f"E{below_limit[:199]}F",
            f"G{below_limit[:199]}H",
        ),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        *("q" * 200, "z" * 201, "<" + "ab " * 400 + ">"),
        *(
            f"é{generate_text(4, 50)}é!",
            f"©{generate_text(4, 50)}è!",
            f"😀{generate_text(5, 50)}😀",
            f"🙀{generate_text(5, 50)}😁",
        ),
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(
    ("length", "per_sort"), [(2, 4096), (13, 4096), (16, 3), (30, 1)]
)
def test_random_texts_with_two_letter_alphabet(spark, length, per_sort):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(200))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, length, stretches_per_sort=per_sort)


def test_removes_frequent_passage_split_across_sort_groups(spark):
    passage = generate_text(1, 80)
    rng = random.Random(1)
    texts = [
        generate_text(rng.randrange(9), 5)
        + passage[rng.randrange(99) :]
        + generate_text(rng.randrange(60), 30)
        for _ in range(120)
    ]
    assert_matches_brute_force(spark, texts, 200, stretches_per_sort=8)


@pytest.fixture
def largest(monkeypatch):
    """Return a list that records the maximum sort group size at each level."""
    sort_by_anchor = repeats._sort_by_anchor
    max_group_sizes = []

    def measure_and_sort(segments, length):
        groups = segments.groupBy("anchor", pmod("row_hash", "parts")).count()
        max_group_sizes.append(groups.agg(F.max("count")).first()[0])
        return sort_by_anchor(segments, length)

    monkeypatch.setattr(repeats, "_sort_by_anchor", measure_and_sort)
    return max_group_sizes


def test_sort_group_size_is_bounded_for_frequent_windows(spark, largest):
    texts = [f"{n}: a common footer" for n in range(900)]
    assert_matches_brute_force(spark, texts, 16, stretches_per_sort=10)
    assert len(largest) == 3 and max(largest) <= 30


def test_default_sort_group_size_depends_on_rows_per_task(spark, largest):
    assert_matches_brute_force(
        spark, [f"{n}: a common footer" for n in range(1500)], 16
    )
    assert max(largest) <= 200


def test_frequent_passage_boundaries_are_not_shuffled_per_window(spark, monkeypatch):
    sort_by_anchor = repeats._sort_by_anchor
    output_sizes = []

    def sort_and_measure(segments, length):
        result = sort_by_anchor(segments, length)
        output_sizes.append(
            result.selectExpr("count(*)", "coalesce(sum(length(body)), 0)").first()
        )
        return result

    monkeypatch.setattr(repeats, "_sort_by_anchor", sort_and_measure)
    texts = [
        f"{generate_text(n, 30)} {generate_text(0, 60)} {generate_text(1000 + n, 30)}"
        for n in range(1, 601)
    ]
    assert_matches_brute_force(spark, texts, 200)
    total_rows, total_bytes = map(sum, zip(*output_sizes))
    assert total_rows < 50 * len(texts) and total_bytes < 8 * sum(map(len, texts))


@pytest.mark.parametrize(("length", "per_sort"), [(40, 2), (75, 5), (200, 4), (450, 6)])
def test_near_duplicates_match_brute_force_across_window_sizes(spark, length, per_sort):
    rng = random.Random(length)
    original = "".join(rng.choices("ab", k=3 * length)) + "ab" * length
    texts = [
        "".join(letter if rng.random() > 1.5 / length else "c" for letter in original)
        for _ in range(70)
    ]
    texts += [
        text[rng.randrange(length) :][: length + rng.randrange(9)]
        for text in texts[:30]
    ]
    assert_matches_brute_force(
        spark, [*texts, texts[40]], length, stretches_per_sort=per_sort
    )


def test_key_collision_raises_and_new_seed_resolves_it(spark, monkeypatch):
    def make_colliding_key(seed, text):
        return row_key(F.length(text), when(seed > 0, text))

    monkeypatch.setattr(repeats, "row_key", make_colliding_key)
    texts = ["a shared start, then this", "a shared start, then that"]
    with pytest.raises(SparkRuntimeException, match="share a key"):
        remove_repeated_substrings(documents(spark, texts), 16)
    assert_matches_brute_force(spark, texts, 16, key_seed=1)


def test_handles_texts_longer_than_scan_chunk(spark):
    long_text = generate_text(7, 40_000)
    texts = [
        long_text,
        long_text[65_400:65_900],
        "a" * 150_000,
        long_text[-250:] + long_text[131_000:131_300],
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_handles_long_text_with_many_spans(spark):
    rng = random.Random(2)
    passages = [rng.randbytes(100).hex() for _ in range(20_000)]
    texts = [separator.join(passages) for separator in "+-"]
    rows = records(remove_repeated_substrings(documents(spark, texts)), "doc_id")
    assert [row["kept_text"] for row in rows] == ["+" * 19_999, "-" * 19_999]


def test_ids_and_extra_columns_do_not_affect_removal(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(3, 50),
        generate_text(4, 50),
    ]
    extra_columns = {
        name: list("abcde") for name in ("row", "spans", "row_hash", "kept_bytes")
    }
    docs = documents(spark, texts, [1, 1, 1, None, None], **extra_columns)
    rows = records(remove_repeated_substrings(docs), "spans")
    assert [row["kept_text"] for row in rows] == ["", "", *texts[2:]]
    assert [row["row_hash"] for row in rows] == list("abcde")
    assert remove_repeated_substrings(docs.limit(0)).count() == 0


def test_sample_corpus_matches_brute_force(spark):
    texts = [row["text"] for row in load_sample_rows("sf0.001", "documents")]
    rows = records(repeated_passages(spark, get_data_folder("sf0.001")), "doc_id")
    for text, spans, row in zip(
        texts, find_repeated_spans(texts, 200), rows, strict=True
    ):
        expected_bytes = b"".join(between(text, spans))
        assert (row["n_bytes"], row["n_spans"]) == (len(text.encode()), len(spans))
        assert row["n_removed"] == row["n_bytes"] - len(expected_bytes)
        assert row["kept_sha256"] == hashlib.sha256(expected_bytes).hexdigest()
