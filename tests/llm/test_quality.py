"""Test line-level quality rules, document filtering and text metrics."""

from collections import Counter

from costloom.llm.quality import apply_quality_rules
from costloom.llm.queries import quality_verdicts
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    records,
    load_sample_rows,
    words_of,
)
from tests.support import get_data_folder


def reference_metrics(text: str | None) -> dict:
    words = words_of(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_removes_failing_lines_and_preserves_other_lines(spark):
    valid_lines = [
        generate_text(1, 60),
        "",
        "He said “stop.”",
        generate_text(2, 60).rstrip("."),
        "Ready?\r",
    ]
    invalid_lines = [
        "Home | News | Shop",
        "Read more »",
        "We use cookies.",
        "no end here",
        "WOW!! BUY!! NOW!!",
    ]
    text = "\n".join(line for pair in zip(invalid_lines, valid_lines) for line in pair)
    (row,) = records(apply_quality_rules(documents(spark, [text])))
    assert row["clean_text"] == "\n".join(valid_lines)
    assert (row["n_navigation_lines"], row["n_boilerplate_lines"]) == (2, 1)
    assert row["n_punctuation_lines"] == 2
    assert row["lost_chars"] == sum(len(line) + 1 for line in invalid_lines)
    assert row["kept"]


def test_requires_terminal_punctuation_regardless_of_line_length(spark):
    # The keyword stuffing is synthetic test data.
    valid_line = generate_text(6, 30)
    stuffing = generate_text(7, 2_000).replace(".", "")
    texts = [f"{valid_line}\n{stuffing[:size]}" for size in (200, 201, 10_000)]
    rows = records(apply_quality_rules(documents(spark, texts)))
    actual = [
        (row["clean_text"], row["n_punctuation_lines"], row["kept"]) for row in rows
    ]
    assert actual == [(valid_line, 1, False)] * 3


def test_removes_long_boilerplate_but_keeps_prose_with_boilerplate_phrase(spark):
    # The banner and footer are synthetic test data.
    banner = (
        "We use cookies to remember your settings and to measure how this site is used. Some of "
        "them are set by our partners. You can change your mind at any time on the settings page. "
        "Closing this message counts as consent."
    )
    footer = f"© 2020 {'Example Holdings and its partners, ' * 8}all rights reserved"
    placeholder = (
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt "
        "ut labore et dolore magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation "
        "ullamco laboris nisi ut aliquip ex ea commodo consequat. Duis aute irure dolor in "
        "reprehenderit in voluptate velit esse cillum dolore eu fugiat nulla pariatur. Excepteur "
        "sint occaecat cupidatat non proident, sunt in culpa qui officia deserunt mollit anim id "
        "est laborum."
    )
    prose = f"{generate_text(8, 60)} The court read the privacy policy. {generate_text(9, 60)}"
    boilerplate_lines = [banner, footer, placeholder, " ".join([banner] * 50)]
    assert min(map(len, boilerplate_lines)) > 200
    rows = records(
        apply_quality_rules(
            documents(spark, [f"{prose}\n{line}" for line in boilerplate_lines])
        )
    )
    assert [(row["clean_text"], row["n_boilerplate_lines"]) for row in rows] == [
        (prose, 1)
    ] * 4


def test_boilerplate_phrase_rule_is_consistent_across_line_lengths(spark):
    mention = "The council read the privacy policy."
    texts = [
        f"{mention} {generate_text(10, 90)[: size - len(mention) - 2]}."
        for size in (150, 200, 201)
    ]
    rows = records(
        apply_quality_rules(documents(spark, [*texts, f"{mention} Then it rose."]))
    )
    assert [row["clean_text"] for row in rows] == [*texts, ""]


def test_non_latin_prose_is_not_classified_as_navigation(spark):
    texts = [
        "Мы вызвали функцию print и увидели на экране долгожданный ответ!",
        "他按下 home 键之后屏幕终于亮了起来。",
        "« Print »",
    ]
    rows = records(apply_quality_rules(documents(spark, texts)), "doc_id")
    assert [row["clean_text"] for row in rows] == [*texts[:2], ""]


def test_removed_fraction_limit_is_inclusive(spark):
    valid_line = generate_text(3, 40)[:179] + "."
    texts = [f"{valid_line}\n{'x' * 119}", f"{valid_line}\n{'x' * 120}"]
    rows = records(apply_quality_rules(documents(spark, texts)), "doc_id")
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_metrics_match_reference_for_edge_case_texts(spark):
    ngram = "a b c d e f g h"
    texts = [
        *(None, "", " \n\t\x0b\x0c\r", "x", "x " * 8, "x " * 9),
        *(ngram, ngram, f"{ngram} z\n{ngram}"),
        *(
            "a b c 😀 #*$%&|<>",
            "a\n\n\na\na \n \n \n",
            "y" * 300_000,
            generate_text(4, 120_000),
        ),
    ]
    rows = records(apply_quality_rules(documents(spark, texts).coalesce(1)), "doc_id")
    for text, row in zip(texts, rows, strict=True):
        assert reference_metrics(text).items() <= row.items()
    assert [row["kept"] for row in rows] == [False] * 12 + [True]


def test_preserves_input_rows_and_extra_columns(spark):
    extra_columns = {
        name: ["mine"] * 3 for name in ("row", "lines", "figures", "KEPT", "a.b")
    }
    docs = documents(spark, [generate_text(5, 30)] * 3, [7, 7, None], **extra_columns)
    result = apply_quality_rules(docs)
    rows = records(result, "doc_id")
    assert [(row["doc_id"], row["kept"]) for row in rows] == [
        (7, True),
        (7, True),
        (None, True),
    ]
    assert all(row["row"] == row["lines"] == row["a.b"] == "mine" for row in rows)
    assert "KEPT" not in result.columns
    assert "Exchange" not in get_physical_plan(result)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_sample_corpus_matches_reference_metrics_and_labels(spark):
    scale_factor = "sf0.01"
    rows_by_id = {
        row["doc_id"]: row
        for row in records(quality_verdicts(spark, get_data_folder(scale_factor)))
    }
    for doc in load_sample_rows(scale_factor, "documents"):
        assert (
            reference_metrics(doc["text"]).items() <= rows_by_id[doc["doc_id"]].items()
        )
    labels = [
        row
        for row in load_sample_rows(scale_factor, "labels")
        if not rows_by_id[row["doc_id"]]["base_failed"]
    ]
    num_correct = sum(
        rows_by_id[row["doc_id"]]["kept"] == row["quality"] for row in labels
    )
    assert num_correct >= 0.98 * len(labels)
