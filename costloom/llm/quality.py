"""Quality rules: filter a document line by line, then keep or reject it by the amount removed."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from costloom.llm.arrays import TokenizedTexts, split_words, to_struct_array
from costloom.llm.steps import apply_text_udf, restore_input_columns, nest_input_columns

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!{}=~^]"
_SENTENCE_MARK = r"[.!?:;…。！？؟।]"
_SENTENCE_END = _SENTENCE_MARK + r"""["'”’»)\]」]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR = r"[|•·›]| [>»/] "

# Link and button labels that count as navigation when they make up a whole line.
_MENU_LABELS = (
    "home|menu|search|next|previous|next page|previous page|back to top|read more|click here|"
    "skip to (?:main )?content|sign in|sign up|log in|log out|share|print|about us|contact us|"
    r"page \d+ of \d+"
)

# Boilerplate phrases from legal footers, consent banners and placeholder text.
_NOTICES = (
    "all rights reserved|privacy policy|cookie policy|terms of (?:use|service)|"
    "uses? (?:of )?cookies|accept (?:all )?cookies|enable javascript|javascript is disabled|"
    r"subscribe to our|follow us on|lorem ipsum|©|copyright (?:\(c\) )?\d{4}"
)

_WORD_STAT_FIELDS = ("n_words", "word_chars", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``. Ratios are given as percentages."""

    # Max percentage of markup characters and exclamation marks in a line; three are always allowed.
    max_noise: int = 12
    # A line is a menu if it has two or more separators and at most this many characters per entry.
    menu_entry: int = 24
    # Max percentage of a document's characters that line filtering may remove.
    max_loss: int = 40
    min_words: int = 20
    # Max percentage of words inside duplicate n-grams of ``repeat_window`` words.
    max_repeats: int = 30
    repeat_window: int = 8
    # Max percentage of a line, of any length, taken up by sentences with a boilerplate phrase.
    max_notices: int = 25


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``LINE_RULES`` that a line fails, or null if it passes or is blank."""
    line_length = length(line)
    n_entries = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = n_entries >= greatest(lit(3), line_length / rules.menu_entry)
    is_label = line.rlike(rf"(?iU)^\W*+(?:{_MENU_LABELS})[^\w.]*+$")
    n_noise_chars = regexp_count(line, lit(_NOISE))
    is_noisy = n_noise_chars > greatest(lit(3), line_length * (rules.max_noise / 100))
    return (
        when(~line.rlike(r"\S"), None)
        .when(is_menu | is_label, "navigation")
        .when(_is_notice(line, rules), "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def _is_notice(line: Column, rules: QualityRules) -> Column:
    """Check whether a line is a banner, footer or placeholder, not just prose that mentions one."""
    lowered = lower(line)
    line_length = length(line)
    sentences = split(regexp_replace(lowered, _SENTENCE_END, "$0\n"), "\n")
    notice_chars = length(
        array_join(F.filter(sentences, lambda s: s.rlike(_NOTICES)), "")
    )
    exceeds_limit = 100 * notice_chars.cast(
        "long"
    ) > rules.max_notices * line_length.cast("long")
    return lowered.rlike(_NOTICES) & exceeds_limit


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and a keep flag to every row, without a shuffle.

    ``clean_text`` is the text without the lines that fail a rule. ``n_<rule>_lines`` counts those
    lines and ``lost_chars`` counts the characters removed. ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are computed on the original text.
    ``base_failed`` flags texts that are too short or too repetitive, and ``kept`` is true for the
    remaining texts that stay within ``max_loss``.

    Null text is treated as empty: its metrics are 0 and it is rejected. Rows are evaluated
    independently with no length limit, so ids and duplicate rows do not affect the result. Empty
    input produces empty output. Added columns overwrite existing columns of the same name.
    """
    lines = transform(
        split("text", "\n"),
        lambda line: struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )
    tagged = nest_input_columns(docs, text=coalesce(text_col, lit(""))).withColumn(
        "lines", lines
    )
    cleaned = tagged.selectExpr(
        "row",
        "text",
        r"filter(lines.line, line -> line RLIKE r'\S') AS worded",
        r"array_join(filter(lines, x -> x.rule IS NULL).line, '\n') AS clean_text",
        *(
            f"bigint(size(filter(lines, x -> x.rule = '{rule}'))) AS n_{rule}_lines"
            for rule in LINE_RULES
        ),
    )
    word_stats = apply_text_udf(
        lambda texts: _compute_word_stats(texts, rules.repeat_window),
        "text",
        ", ".join(f"{name} long" for name in _WORD_STAT_FIELDS),
    )
    metrics = cleaned.withColumn("figures", word_stats).selectExpr(
        "*",
        "figures.*",
        f"bigint(regexp_count(text, '{_SYMBOL}')) AS n_symbols",
        "bigint(size(worded) - size(array_distinct(worded))) AS n_dup_lines",
        "bigint(length(text) - length(clean_text)) AS lost_chars",
    )
    failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeats} * n_words"
    kept_sql = f"NOT base_failed AND 100 * lost_chars <= {rules.max_loss} * bigint(length(text))"
    return restore_input_columns(
        metrics.withColumn("base_failed", expr(failed_sql)).withColumn(
            "kept", expr(kept_sql)
        ),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "lost_chars"),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "clean_text",
    )


def _compute_word_stats(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    words = split_words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    return to_struct_array(
        n_words=np.bincount(words.rows, minlength=len(texts)),
        word_chars=np.bincount(words.rows, lengths, len(texts)).astype(np.int64),
        n_repeat_words=np.bincount(
            words.rows[_mark_repeated_words(words, ngram_size)], minlength=len(texts)
        ),
    )


def _mark_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return a mask of the words inside an n-gram that occurs more than once in the same text."""
    mask = np.zeros(len(words.ids), bool)
    if len(mask) <= ngram_size:
        return mask
    rows = sliding_window_view(words.rows, ngram_size)
    starts = np.flatnonzero(rows[:, 0] == rows[:, -1])
    keys = np.empty((len(starts), ngram_size + 1), np.int32)
    keys[:, 0] = words.rows[starts]
    keys[:, 1:] = sliding_window_view(words.ids, ngram_size)[starts]
    binary_keys = pa.Array.from_buffers(
        pa.binary(4 * (ngram_size + 1)), len(starts), [None, pa.py_buffer(keys.ravel())]
    )
    ngram_ids = binary_keys.dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for offset in range(ngram_size):
        mask[repeat_starts + offset] = True
    return mask
