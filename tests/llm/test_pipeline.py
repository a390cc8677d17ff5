"""Test the pipeline stages and the CLI on a small synthetic corpus."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from costloom.llm import cli
from costloom.llm.bpe import Vocabulary
from costloom.llm.steps import keep, workspace
from tests.llm.support import (
    documents,
    build_tiktoken_encoding,
    generate_text,
    records,
    words_of,
)


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = {
        0: original,
        1: original + " One more.",
        2: original,
        3: f"{generate_text(3, 200)}\n{passage}",
        4: f"{passage}\n{generate_text(4, 200)}",
        5: f"Home | News | Shop\n{generate_text(5, 100)}",
        6: "spam " * 100,
        7: None,
    }
    columns = {
        "lang": ["xx"] * 8,
        "source": ["a"] * 3 + [None] * 5,
        "kept": ["mine"] * 8,
    }
    docs = documents(spark, list(texts.values()), list(texts), **columns)
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = keep(stage(spark, docs, "unused"), name)
        results.append(records(docs, "doc_id"))
    cleaned, deduplicated, repeats_removed, mixed, encoded = results

    for rows in results[:-1]:
        assert list(rows[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert [row["text"] for row in cleaned] == [
        *list(texts.values())[:5],
        generate_text(5, 100),
    ]
    assert [row["doc_id"] for row in deduplicated] == [0, 3, 4, 5]
    assert [row["text"].strip() for row in repeats_removed] == [
        original,
        generate_text(3, 200),
        generate_text(4, 200),
        generate_text(5, 100),
    ]
    word_counts = [
        sum(len(words_of(row["text"])) for row in mixed if row["source"] == s)
        for s in ("a", None)
    ]
    assert word_counts == [round(800 * 5 / 7), round(800 * 2 / 7)]
    reference_encoding = build_tiktoken_encoding(Vocabulary.load())
    expected = sorted(reference_encoding.encode_ordinary(row["text"]) for row in mixed)
    assert sorted(row["token_ids"] for row in encoded if row["round_trip"]) == expected
    epochs = sorted(
        (row["epoch"], row["n_tokens"]) for row in encoded if row["doc_id"] == 0
    )
    assert [epoch for epoch, _ in epochs] == [0, 1] and epochs[0][1] > epochs[1][1]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [(0, {1, 2}), (1, {1, 2, 3, None}), (2, {2}), (3, {1, 2}), (4, {1, 2, 3, None})],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, stage, ids):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60_000),
        None,
        "",
    ]
    extra_columns = dict.fromkeys(("lang", "source", "epoch", "row"), [None] * 5)
    docs = documents(spark, texts, [1, 1, 2, 3, None], **extra_columns)
    _, run_stage = corpus_pipeline.PIPELINE_STAGES[stage]
    assert {row["doc_id"] for row in records(run_stage(spark, docs, "unused"))} == ids
    assert run_stage(spark, docs.limit(0), "unused").count() == 0


def test_cli_commands_chain_through_parquet_folders(spark, tmp_path):
    documents(spark, [f"Share\n{generate_text(1, 40)}", "too short"]).write.parquet(
        f"{tmp_path}/raw"
    )
    ranks_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    assert cli.main(["clean", f"{tmp_path}/raw", f"{tmp_path}/clean"]) == 0
    assert (
        cli.main(
            ["encode", f"{tmp_path}/clean", f"{tmp_path}/ids", "--ranks", ranks_path]
        )
        == 0
    )
    expected = build_tiktoken_encoding(Vocabulary.load()).encode_ordinary(
        generate_text(1, 40)
    )
    assert records(spark.read.parquet(f"{tmp_path}/ids")) == [
        {"doc_id": 0, "token_ids": expected}
    ]


def test_workspace_deletes_intermediate_files_and_preserves_result(spark):
    with workspace(spark, "test") as materialize:
        intermediate_df = materialize(spark.range(5))
        result = keep(intermediate_df, "test")
        files = [Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert result.count() == 5 and not any(file.exists() for file in files)
