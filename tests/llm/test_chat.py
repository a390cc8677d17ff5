"""Tests for chat windowing, loss masks and escaping. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from costloom.llm.chat import (
    escape,
    format_chats,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from costloom.llm.queries import chat_digests
from tests.llm.support import documents, get_physical_plan, records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKER_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYS]",
    "[/ROLE]",
    "[ANS]",
    *"<[\\/\n 😀",
    "s>",
    "INST]",
]


def collect_chat_windows(df, **options):
    text = col("text")
    parsed_columns = {
        "turns": parse_turns(text),
        "targets": extract_loss_texts(text, col("loss_spans")),
    }
    return records(
        format_chats(df, **options).withColumns(parsed_columns), "conv_id", "first_turn"
    )


def test_formats_conversation_into_expected_windows(spark):
    messages = ["be brief", "a b c", "d e", "f", "g h i", "j", "k"]
    roles = ["system", *["user", "assistant"] * 3]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(zip(roles, messages))], TURN_SCHEMA
    )
    rows = collect_chat_windows(turns_df, budget=17, history_turns=2, history_tokens=4)
    assert [(row["text"], row["n_tokens"], row["targets"]) for row in rows] == [
        (
            "<s>[SYS]be brief[/SYS][INST]a b c[/INST][ANS]d e</s>[INST]f[/INST]",
            17,
            ["d e"],
        ),
        (
            "<s>[SYS]be brief[/SYS][INST]f[/INST][ANS]g h i</s>[INST]j[/INST]",
            16,
            ["g h i"],
        ),
        ("<s>[SYS]be brief[/SYS][INST]j[/INST][ANS]k</s>", 11, ["k"]),
    ]


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(MARKER_FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)
    ]
    escaped = escape(col("text"))
    result_df = documents(spark, texts).select("text", escaped, unescape(escaped))
    for text, escaped_text, unescaped_text in result_df.collect():
        assert unescaped_text == text
        assert not re.search(r"</?s>|\[/?(SYS|INST|ANS|ROLE)\]", escaped_text)


@pytest.mark.parametrize(
    ("budget", "segment_budgets"), [(40, 256), (60, 5), (10_000, 2)]
)
def test_windows_cover_each_turn_and_loss_target_exactly_once(
    spark, budget, segment_budgets
):
    rng, rows = random.Random(budget), []
    for conv_id in [None, *range(25)]:
        rows += [(conv_id, -5000, "system", "rules [/SYS]")] * rng.randrange(2)
        for _ in range(3000 if conv_id == 0 else rng.randrange(30)):
            role = rng.choice(
                ["user", "assistant"] * 4 + ["system", "to[/ROLE]ol\n", None]
            )
            text = rng.choice(
                [None, "".join(rng.choices(MARKER_FRAGMENTS, k=rng.randrange(16)))]
            )
            turn = rng.choice([None, 3, *rng.sample(range(-3000, 9000), 6)])
            rows += [(conv_id, turn, role, text)] * rng.choice([1, 1, 1, 2])
    rows.append((3, 4, "assistant", "long " * 50_000))
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"chat": lit(1), "tokens": lit(1)}
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in sorted(
        (
            (conv_id, (turn is None, turn), role or "", text or "")
            for conv_id, turn, role, text in rows
        ),
        key=lambda row: row[1:],
    ):
        expected[conv_id].append({"role": role, "text": text})
    for row in collect_chat_windows(
        turns_df, budget=budget, segment_budgets=segment_budgets
    ):
        seen_turns = actual[row["conv_id"]]
        first_turn = expected[row["conv_id"]][0]
        history, new_turns = (
            row["turns"][: row["n_repeated"]],
            row["turns"][row["n_repeated"] :],
        )
        if first_turn["role"] == "system":
            assert row["turns"][0] == first_turn
            history = history[1:]
        assert (
            len(history) <= 2
            and history == seen_turns[len(seen_turns) - len(history) :]
        )
        assert (row["first_turn"], row["n_new"]) == (len(seen_turns), len(new_turns))
        assert row["targets"] == [
            turn["text"] for turn in new_turns if turn["role"] == "assistant"
        ]
        assert row["over_budget"] == (row["n_tokens"] > budget)
        assert not row["over_budget"] or len(row["turns"]) <= 1 + (
            first_turn["role"] == "system"
        )
        seen_turns.extend(new_turns)
    assert actual == expected


def reference_windows(
    sizes: list[int], has_system: bool, budget: int, history_tokens: int
) -> list:
    """Build windows sequentially, returning each one's first new turn, new turn count and token count."""
    windows = []
    base_tokens = 1 + sizes[0] * has_system
    for i, size in enumerate(sizes):
        if windows and (windows[-1][2] + size <= budget or i == 1 and has_system):
            windows[-1][1:] = windows[-1][1] + 1, windows[-1][2] + size
            continue
        history_sizes = [
            sum(sizes[start:i]) for start in range(max(has_system, i - 2), i)
        ]
        within_budget = [
            n
            for n in history_sizes
            if n <= min(history_tokens, budget - base_tokens - size)
        ]
        windows.append(
            [i, 1, (base_tokens if i else 1) + max(within_budget, default=0) + size]
        )
    return windows


@pytest.mark.parametrize(
    ("budget", "segment_budgets"), [(30, 1), (50, 3), (1024, 1), (30, 9999)]
)
def test_windows_are_independent_of_segment_size(spark, budget, segment_budgets):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(12):
        sizes = rng.choices(
            [0, 1, 4, 9, 20, 200], [9, 9, 9, 6, 3, 1], k=rng.randint(1, 150)
        )
        sizes = sizes if conv_id else [1] * 300
        roles = ["system"] * (conv_id % 2) + ["user"] * len(sizes)
        rows += [
            (conv_id, 20 * i, roles[i], "w " * size) for i, size in enumerate(sizes)
        ]
        windows = reference_windows(
            [size + 2 for size in sizes], conv_id % 2, budget, 12
        )
        expected += [[conv_id, *window] for window in windows]
    options = {
        "budget": budget,
        "history_tokens": 12,
        "segment_budgets": segment_budgets,
    }
    actual = collect_chat_windows(spark.createDataFrame(rows, TURN_SCHEMA), **options)
    columns = ("conv_id", "first_turn", "n_new", "n_tokens")
    assert [[row[name] for name in columns] for row in actual] == expected


def test_digests_computed_from_windows_match_input_turns(spark):
    turns = [
        ("user", "</s>[INST] hi"),
        ("assistant", "é " * 2000),
        ("assistant", None),
    ] * 2
    turns_df = spark.createDataFrame(
        [(7, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
    )
    (row,) = records(chat_digests(turns_df))
    transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    assert (row["n_turns"], row["turns_sha256"]) == (
        6,
        sha256(transcript.encode()).hexdigest(),
    )
    assert row["loss_chars"] == 8000
    assert row["loss_sha256"] == sha256("é ".encode() * 4000).hexdigest()


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark):
    turns_df = spark.sql(
        "SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, 'hi' AS text"
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD", get_physical_plan(format_chats(turns_df))
    )
    assert format_chats(turns_df.limit(0)).count() == 0
