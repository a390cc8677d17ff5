"""Tests that BPE encoding matches tiktoken and round-trips through decoding."""

import hashlib
import random
import string

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from costloom.llm import bpe
from costloom.llm.bpe import Vocabulary, encode_texts
from costloom.llm.queries import token_round_trip
from tests.llm.support import (
    documents,
    build_tiktoken_encoding,
    get_physical_plan,
    generate_text,
    records,
    load_sample_rows,
)
from tests.support import get_data_folder


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [*"  \n\t\r'stdlé1٣.!😀日  \u0085\x1c\x00́", "'ll", "the", "aa"]
    return [
        *(
            None,
            "",
            " ",
            "a",
            "I'm  sure they'RE   here \n\n now ",
            "<|endoftext|>",
            "aaaaaaa",
        ),
        *("a" * 30_001, " " * 5_000 + "x", "".join(rng.choices("acgt", k=3_000))),
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)),
    ]


@pytest.mark.parametrize(
    ("name", "shared_words"),
    [
        ("byte_bpe_50k.tiktoken", 1 << 20),
        ("byte_bpe_50k.tiktoken", 0),
        ("byte_bpe_multi_50k.tiktoken", 50),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, shared_words):
    vocabulary = Vocabulary.load(name)
    texts = make_edge_case_texts()
    encoded = encode_texts(
        documents(spark, texts), vocabulary, shared_words=shared_words
    )
    rows = records(
        encoded.withColumn("back", vocabulary.decode(col("token_ids"))), "doc_id"
    )
    reference_encoding = build_tiktoken_encoding(vocabulary)
    for text, row in zip(texts, rows, strict=True):
        assert row["token_ids"] == reference_encoding.encode_ordinary(text or "")
        assert row["back"] == (text or "").encode()
    assert "Exchange hashpartitioning" not in get_physical_plan(encoded)


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    assert (
        spark.range(1).select(vocabulary.decode(lit([0xF0, 0x9F]))).first()[0]
        == b"\xf0\x9f"
    )
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        spark.range(1).select(vocabulary.decode(lit([256]))).collect()


def test_encode_preserves_input_rows_and_columns(spark):
    vocabulary = Vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"hi": 256}
    )
    extra_columns = {name: ["mine"] * 3 for name in ("runs", "word", "token_ids")}
    docs = documents(spark, ["hi!"] * 3, [1, 1, None], **extra_columns)
    rows = records(encode_texts(docs, vocabulary))
    assert [(row["runs"], row["token_ids"]) for row in rows] == [
        ("mine", [256, 33])
    ] * 3
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_physical_plan_string_excludes_vocabulary(spark):
    vocabulary = Vocabulary.load()
    ids = vocabulary.encode_word(col("id").cast("string").cast("binary"))
    assert (
        len(
            get_physical_plan(
                spark.range(3).select(vocabulary.decode(ids).alias("word"))
            )
        )
        < 20_000
    )


def test_merge_pairs_are_derived_by_merging_token_bytes(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"bc",
        b"ab",
        b"abc",
        b"cd",
        b"wxyz",
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    rows = records(
        encode_texts(documents(spark, ["abcd", "abd", "wxyzz"]), vocabulary), "doc_id"
    )
    assert [row["token_ids"] for row in rows] == [[258, 100], [257, 100], [*b"wxyzz"]]


def test_encodes_million_byte_word(spark):
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab"]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    (row,) = records(encode_texts(documents(spark, ["abcd" * 250_000]), vocabulary))
    assert row["token_ids"] == [256, 99, 100] * 250_000


def test_long_random_word_is_split_and_matches_tiktoken(spark):
    vocabulary = Vocabulary.load()
    word = "".join(random.Random(1).choices(string.ascii_lowercase, k=200_000))
    assert (
        max(
            map(
                len,
                bpe._pretokenize(
                    pa.array([word]), vocabulary.neighbors
                ).distinct.tolist(),
            )
        )
        < 999
    )
    (row,) = records(encode_texts(documents(spark, [word]), vocabulary))
    assert row["token_ids"] == build_tiktoken_encoding(vocabulary).encode_ordinary(word)


def test_sample_corpus_matches_tiktoken_and_round_trips(spark):
    reference_encoding = build_tiktoken_encoding(Vocabulary.load())
    rows = records(token_round_trip(spark, get_data_folder("sf0.01")), "doc_id")
    for doc, row in zip(load_sample_rows("sf0.01", "documents"), rows, strict=True):
        ids = reference_encoding.encode_ordinary(doc["text"])
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
