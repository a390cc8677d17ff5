"""Test keep-first substring deduplication against a brute-force scan of every window."""

import random

import pytest

from costloom.llm import tally
from costloom.llm.queries import substring_dedup
from costloom.llm.queries_sql import SUBSTRING_DEDUP
from costloom.llm.substrings import deduplicate_substrings
from tests.llm.support import (
    documents,
    generate_text,
    records,
    run_sample_sql,
    words_of,
)
from tests.support import assert_same_table, get_data_folder


def find_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    seen, result = set(), []
    for words in map(words_of, texts):
        result.append(set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                result[-1].update(range(start, start + window))
            seen.add(ngram)
    return result


def assert_matches_brute_force(spark, texts, window, **options):
    docs = documents(spark, texts[::-1], range(len(texts))[::-1])
    rows = records(deduplicate_substrings(docs, window, **options), "doc_id")
    for text, removed, row in zip(
        texts, find_removed_positions(texts, window), rows, strict=True
    ):
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        stops = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        assert [tuple(span.values()) for span in row["removed_spans"]] == list(
            zip(starts, stops)
        )
        assert row["n_words"] == len(words := words_of(text))
        assert words_of(row["kept_text"]) == [
            w for pos, w in enumerate(words) if pos not in removed
        ]


def make_numbered_words(prefix: str, count: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


@pytest.mark.parametrize("crowd", [None, 1])
def test_edge_cases_match_brute_force(spark, crowd):
    texts = [None, "", " \n", "tiny", "tiny", "x " * 20, "y " * 21, "p q r " * 5_000]
    for offset in range(11):
        for size in (19, 20):
            passage = make_numbered_words(f"s{offset}é{size}_", size)
            texts += [
                f"{make_numbered_words('a', offset)} {passage}",
                f"{make_numbered_words('b', 3)}\t{passage}\x0bend",
            ]
    texts += [
        make_numbered_words("h", 12),
        make_numbered_words("h", 12, 12),
        make_numbered_words("h", 24),
        make_numbered_words("H", 24),
    ]
    long_text = generate_text(1, 60_000)
    texts += [
        long_text[200_000:200_400],
        long_text,
        long_text[-300:] + " " + long_text[:300],
    ]
    assert_matches_brute_force(spark, texts, 20, crowd=crowd)


@pytest.mark.parametrize(("window", "crowd"), [(2, 4096), (9, 4096), (12, 40), (20, 6)])
def test_random_texts_with_two_word_vocabulary(spark, monkeypatch, window, crowd):
    monkeypatch.setattr(tally, "PAGE_BYTES", 700)
    monkeypatch.setattr(tally, "HASHES_PER_BUCKET", 100)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randrange(150))) for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts, window, crowd=crowd)


def test_finds_duplicate_when_source_is_not_first_block_matching_probe(spark):
    block = make_numbered_words("b", 10)
    tail = make_numbered_words("t", 10)
    texts = [f"{block} {generate_text(seed, 15)}" for seed in range(25)]
    texts += [f"{block} {tail}", f"one {block} {tail} two"]
    assert find_removed_positions(texts, 20)[-1] == set(range(1, 21))
    assert_matches_brute_force(spark, texts, 20)


def test_keeps_first_occurrence_by_id_and_preserves_whitespace_and_extra_columns(spark):
    passage_a, passage_b, passage_c = (
        make_numbered_words(prefix, 20) for prefix in "abc"
    )
    texts = [
        f"Top\n\n{passage_a}\tend.\n",
        passage_a,
        passage_b,
        passage_b,
        passage_b,
        f"{passage_c} x",
        f"{passage_c} y",
    ]
    extra_columns = {
        name: list("abcdefg")
        for name in ("row", "id", "spans", "row_hash", "kept_text")
    }
    docs = documents(spark, texts, [2, 1, 3, 3, None, 4, 4], **extra_columns)
    rows = records(deduplicate_substrings(docs), "spans")
    assert [row["kept_text"] for row in rows[:5]] == [
        "Top\n\nend.\n",
        passage_a,
        passage_b,
        passage_b,
        "",
    ]
    assert sorted(len(words_of(row["kept_text"])) for row in rows[5:]) == [1, 21]
    assert [row["row_hash"] for row in rows] == list("abcdefg")
    assert deduplicate_substrings(docs.limit(0)).count() == 0


def test_sample_corpus_matches_reference_sql(spark):
    actual = substring_dedup(spark, get_data_folder("sf0.01")).toArrow()
    assert_same_table(actual, run_sample_sql(SUBSTRING_DEDUP, "sf0.01", "documents"))
