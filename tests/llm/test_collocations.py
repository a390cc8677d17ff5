"""Tests for collocation parsing, counting and ranking, checked against brute-force phrase counts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from costloom.llm import collocations, tally
from costloom.llm.collocations import link_score_sql, mine_collocations
from costloom.llm.prefix_free import PhraseCounter
from costloom.llm.queries import top_collocations
from costloom.llm.queries_sql import TOP_COLLOCATIONS
from tests.llm.support import documents, generate_text, run_sample_sql
from tests.support import assert_same_table, get_data_folder, collect_sorted_rows


def reference_collocations(texts, min_count, max_words, absorbed_percent, top):
    """Return the expected rows for a single language, omitting the language column."""
    counts = Counter()
    for text in texts:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(size))))
    n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    candidates = {
        phrase for phrase in counts if len(phrase) > 1 and counts[phrase] >= min_count
    }
    absorbed = {
        subphrase
        for phrase in candidates
        for size in range(2, len(phrase))
        for subphrase in zip(*(phrase[offset:] for offset in range(size)))
        if 100 * counts[phrase] >= absorbed_percent * counts[subphrase]
    }
    rows = []
    for phrase in candidates - absorbed:
        splits = (
            (k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
        )
        score, _, left, right = min(
            (1000 * counts[phrase] * n_words // (x * y), k, x, y) for k, x, y in splits
        )
        rows.append((" ".join(phrase), counts[phrase], left, right, n_words, score))
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(rank, *row) for rank, row in enumerate(rows[:top], 1)]


def test_mines_expected_collocations_from_small_corpus(spark):
    texts = ["New York is new.", "new\tYORK  is big, new york", "york: new", None, ""]
    extra_columns = {name: ["mine"] * 5 for name in ("phrase", "count", "page", "a")}
    docs = documents(
        spark, texts, lang=[None, "und", None, "xx", "xx"], **extra_columns
    )
    # 'york is' occurs only within 'new york is', whose two splits score 2400 and 4000.
    assert collect_sorted_rows(mine_collocations(docs, min_count=2)) == [
        ("und", 1, "new york is", 2, 5, 2, 12, 2400),
        ("und", 2, "new york", 3, 5, 4, 12, 1800),
    ]
    assert mine_collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("chunk_words", "min_count", "max_words", "absorbed_percent", "top"),
    [
        (1, 3, 5, 100, 10_000),
        (4, 5, 4, 60, 20),
        (24, 1, 2, 100, 50),
        (24, 300, 5, 100, 500),
    ],
)
def test_random_and_duplicate_texts_match_reference(
    spark, monkeypatch, chunk_words, min_count, max_words, absorbed_percent, top
):
    monkeypatch.setattr(tally, "PAGE_BYTES", 30_000)
    monkeypatch.setattr(collocations, "_LISTS_PER_MERGE", 5)
    rng = random.Random(chunk_words)
    fragments = [
        *["a ", "b ", "A ", "c\t"] * 6,
        "É ",
        "é ",
        "～ ",
        "😀 ",
        "\xa0",
        *".,;:!?\n\x0b\x0c\r ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(90)]
    texts += [texts[0]] * 400 + [None, "", "...", "z " * 30_000]
    texts.append("".join(rng.choices(fragments, k=100_000)))
    langs = [rng.choice(["en", "", None]) for _ in texts]
    options = {"min_count": min_count, "max_words": max_words, "top": top}
    options["absorbed_percent"] = absorbed_percent
    expected = [
        (output_lang, *row)
        for output_lang, lang in (("", ""), ("en", "en"), ("und", None))
        for row in reference_collocations(
            [t for t, doc_lang in zip(texts, langs) if doc_lang == lang], **options
        )
    ]
    docs = documents(spark, texts, lang=langs)
    assert (
        collect_sorted_rows(mine_collocations(docs, chunk_words=chunk_words, **options))
        == expected
    )


def test_dictionary_deduplicates_passages_regardless_of_offset(spark):
    texts = [
        f"{generate_text(seed, seed)} {generate_text(0, 2_000)}"
        for seed in range(1, 41)
    ]
    docs = documents(spark, texts, lang=["xx"] * len(texts))
    chunks_df = PhraseCounter(5, 1, 24).dictionary(docs, sum(map(len, texts)))
    stored_length, max_frequency = chunks_df.agg(
        F.sum(length("chunk")), F.max("frequency")
    ).first()
    assert max_frequency == 40 and stored_length < sum(map(len, texts)) / 10


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    n_words = 10**17 - 3
    left = 10**15 + 2
    right = 10**17 - 103
    score_sql = link_score_sql(*map(str, (phrase_count, n_words, left, right)))
    assert spark.sql(f"SELECT {score_sql}").first()[
        0
    ] == 1000 * phrase_count * n_words // (left * right)


def test_sample_corpus_collocations_match_reference_sql(spark):
    actual = top_collocations(spark, get_data_folder("sf0.01")).toArrow()
    assert actual.num_rows > 10
    assert_same_table(actual, run_sample_sql(TOP_COLLOCATIONS, "sf0.01", "documents"))
