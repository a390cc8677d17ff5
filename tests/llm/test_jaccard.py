"""Tests for the Jaccard similarity join and connected components, checked against all-pairs comparison."""

import random

import pytest

from costloom.llm import jaccard
from costloom.llm.components import label_components
from costloom.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_self_join,
)
from costloom.llm.queries import similar_documents
from costloom.llm.steps import workspace
from tests.llm.support import (
    documents,
    find_connected_components,
    generate_text,
    records,
    load_sample_rows,
    get_shingles,
    find_similar_pairs,
)
from tests.support import get_data_folder


def make_near_duplicate_texts() -> list[str | None]:
    """Generate groups in which each text is a small edit of an earlier one, plus a few edge cases."""
    rng, texts = random.Random(0), []
    for seed, size in enumerate([12, 40, 40, 90, 200]):
        variants = [generate_text(seed, size).split()]
        for _ in range(35):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng.random(), 3
            ).split()[: rng.randrange(3)]
            variants.append(words)
        texts.extend(map(" ".join, variants))
    rng.shuffle(texts)
    return [
        *texts,
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two x",
        "É",
        "é",
        "z " * 50,
    ]


def assert_components(rows, texts, width, threshold):
    shingle_sets = [get_shingles(text, width) for text in texts]
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    expected = find_connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, threshold)
    )
    assert [row["component_id"] for row in rows] == expected


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.6")])
def test_near_duplicate_components_match_reference(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "_POSTINGS_PER_PART", 4)
    texts = make_near_duplicate_texts()
    result_df = jaccard_components(documents(spark, texts), width, float(threshold))
    assert_components(records(result_df, "doc_id"), texts, width, threshold)


@pytest.mark.parametrize("short_list", [6, 25])
def test_self_join_finds_all_similar_pairs_of_distinct_sets(
    spark, monkeypatch, short_list
):
    monkeypatch.setattr(jaccard, "_SHORT_LIST", short_list)
    monkeypatch.setattr(jaccard, "_RANKED_SHINGLES", 0)
    texts = make_near_duplicate_texts()
    shingle_sets = [get_shingles(text, 5) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    members_df, pairs_df = jaccard_self_join(documents(spark, texts))
    assert [
        row["representative"] for row in records(members_df, "doc_id")
    ] == representatives
    assert sorted(pairs_df.collect()) == sorted(
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_similar_pairs(shingle_sets, "0.8")
        if representatives[a] == a and representatives[b] == b
    )


def test_unranked_boilerplate_line_does_not_inflate_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_RANKED_SHINGLES", 0)
    original_verified = jaccard._JaccardSelfJoin.verified
    candidate_counts = []

    def count_and_verify(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(jaccard._JaccardSelfJoin, "verified", count_and_verify)
    boilerplate = " ".join(f"extraordinarily{n}" for n in range(9))
    texts = [f"{boilerplate}\n{generate_text(n // 2, 200)} {n}" for n in range(300)]
    rows = records(jaccard_components(documents(spark, texts)), "doc_id")
    assert [row["component_id"] for row in rows] == [n - n % 2 for n in range(300)]
    assert sum(candidate_counts) < 600


def make_templated_texts(count: int, words: int, slots: int) -> list[str]:
    """Generate texts from one template, filling each evenly spaced slot with one of two words."""
    rng = random.Random(count)
    template = generate_text(0, words).split()
    step = words // slots
    return [
        " ".join(
            w + rng.choice("xy") * (i % step == step // 2)
            for i, w in enumerate(template)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "words", "slots"), [(300, 300, 30), (900, 300, 30), (60, 9000, 900)]
)
def test_verified_pair_count_scales_with_matches_for_templated_texts(
    spark, monkeypatch, count, words, slots
):
    original_verified = jaccard._JaccardSelfJoin.verified
    pair_counts = []

    def verify_and_count(join, candidates_df):
        pair_counts.append((pairs_df := original_verified(join, candidates_df)).count())
        return pairs_df

    monkeypatch.setattr(jaccard._JaccardSelfJoin, "verified", verify_and_count)
    texts = make_templated_texts(count, words, slots)
    rows = records(jaccard_components(documents(spark, texts), 4, 0.85), "doc_id")
    edges = find_similar_pairs([get_shingles(text, 4) for text in texts], "0.85")
    assert [row["component_id"] for row in rows] == find_connected_components(
        count, edges
    )
    assert sum(pair_counts) <= 3 * len(edges) + 10 < count * (count - 1) / 200 + 10


def test_compares_bitmaps_of_different_widths(spark):
    words = [f"w{n}" for n in range(1000)]
    texts = [" ".join(words[:size]) for size in (340, 390, 680, 790)]
    rows = records(jaccard_components(documents(spark, texts), 4, 0.85), "doc_id")
    assert [row["component_id"] for row in rows] == [0, 0, 2, 2]


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_counts_shingles_across_all_batches(spark, configure, monkeypatch, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    original_frequency_classes = jaccard.frequency_classes
    captured_log_counts = []

    def spy_frequency_classes(tokens, log_counts):
        captured_log_counts.extend(log_counts.tolist())
        return original_frequency_classes(tokens, log_counts)

    monkeypatch.setattr(jaccard, "frequency_classes", spy_frequency_classes)
    texts = [
        "f g h i j first",
        *(f"a b c d e {n}" for n in range(16)),
        "f g h i j last",
    ]
    docs = documents(spark, texts).repartition(-(-len(texts) // batch_rows))
    jaccard_components(docs)
    assert sorted(2**log_count for log_count in captured_log_counts) == [2, 16]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_numbered_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    long_text = generate_text(1, 60_000)
    texts = [
        make_numbered_words("a", 23),
        make_numbered_words("a", 20),
        make_numbered_words("b", 23),
        make_numbered_words("b", 19),
    ]
    texts += [
        long_text,
        long_text + " end",
        long_text[:200_000] + generate_text(2, 30_000),
    ]
    rows = records(jaccard_components(documents(spark, texts), 4, 0.85), "doc_id")
    assert [row["component_id"] for row in rows] == [0, 0, 2, 3, 4, 4, 6]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    texts = [text_a + " more", text_a, text_a, text_a, text_b, text_b, text_c, None, ""]
    extra_columns = {
        name: ["mine"] * len(texts) for name in ("row", "row_hash", "node", "id")
    }
    docs = documents(
        spark, texts, [5, 3, 3, None, None, None, 5, 8, 9], **extra_columns
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in records(result_df, "doc_id")]
    assert actual == [(3, text_a), (5, text_c), (8, None), (9, ""), (None, text_b)]


def test_empty_input_yields_no_components(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_labels_components_spanning_multiple_tasks(spark):
    edges = (
        {(n, n + 1) for n in range(150)}
        | {(200, n) for n in range(201, 300)}
        | {(310, 311)}
    )
    with workspace(spark, "test") as store:
        edges_df = store(spark.createDataFrame(sorted(edges), "a long, b long"))
        labels = dict(label_components(edges_df, store, links_per_task=40).collect())
    expected = find_connected_components(312, edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert len(set(labels.values())) == 3
    assert all(expected[node] == expected[label] for node, label in labels.items())


def test_sample_corpus_components_match_reference(spark):
    texts = [row["text"] for row in load_sample_rows("sf0.01", "documents")]
    rows = records(similar_documents(spark, get_data_folder("sf0.01")), "doc_id")
    assert_components(rows, texts, 4, "0.85")
