"""Test the string kernel and toxicity classifier. All insults here are synthetic test data."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from costloom.llm import steps
from costloom.llm.optimize import fit_svm
from costloom.llm.queries import read_table, toxicity_scores
from costloom.llm.string_kernel import DECAY, GAIN, Landmarks, CodePointSequences
from costloom.llm.toxicity import fit_toxicity, label_sentences, score_toxicity
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    records,
    load_sample_rows,
)
from tests.support import get_data_folder

INSULTS = ["blockhead", "numbskull", "dimwit"]


def reference_kernel(left: str, right: str) -> float:
    """Compute the kernel by enumerating all common subsequences starting at the first character."""

    def compute_subsequence_weights(text: str) -> Counter:
        weights = Counter()
        for tail_length in range(len(text)):
            for positions in combinations(range(1, len(text)), tail_length):
                num_skipped = max(positions, default=0) - tail_length
                subsequence = text[0] + "".join(text[pos] for pos in positions)
                weights[subsequence] += GAIN ** (tail_length / 2) * DECAY**num_skipped
        return weights

    right_weights = compute_subsequence_weights(right)
    return sum(
        weight * right_weights[subsequence]
        for subsequence, weight in compute_subsequence_weights(left).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{generate_text(n, 4)} {INSULTS[n % 3]} {generate_text(-n, 3)}", 1)
        for n in range(1, 40)
    ]
    rows += [(generate_text(n, 9), 0) for n in range(100, 500)] + [
        (None, 1),
        ("", 1),
        ("dimwit", None),
    ]
    return fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_kernel_equals_sum_over_common_subsequences():
    landmark_texts = ["idiot", "idiot ", "idle", "banana", "a"]
    texts = ["idiot", "id iot now", "idiiot", "bananas", "é1", "a", "an a", "dot"]
    landmarks = Landmarks(landmark_texts)
    sequences = CodePointSequences.of(texts)
    expected = np.array(
        [
            [reference_kernel(text, landmark) for landmark in landmark_texts]
            for text in texts
        ]
    )
    np.testing.assert_allclose(landmarks.kernel(sequences), expected, rtol=1e-5)
    weights = np.array([2.0, 0.1, -1.0, 0.5, 3.0])
    np.testing.assert_allclose(
        landmarks.weighted_sums(sequences, weights), expected @ weights, 1e-5
    )


def test_svm_matches_exact_solution_when_all_examples_are_landmarks():
    rng = random.Random(0)
    texts = sorted({"a" + "".join(rng.choices("ab c", k=4)) for _ in range(40)})
    labels = np.array(
        [1.0 if "bc" in text.replace(" ", "") else -1.0 for text in texts]
    )
    exact_kernel = np.array(
        [[reference_kernel(left, right) for right in texts] for left in texts]
    )
    cost = 1e-3

    # Solve the dual problem by exactly optimizing two multipliers at a time (SMO).
    dual = exact_kernel + np.eye(len(texts)) / cost
    multipliers = np.zeros(len(texts))
    for i, j in list(combinations(range(len(texts)), 2)) * 60:
        gradient = labels[i] - labels[j] - (dual[i] - dual[j]) @ multipliers
        step = gradient / (dual[i, i] + dual[j, j] - 2 * dual[i, j])
        for index, direction in ((i, 1), (j, -1)):
            if labels[index] * (multipliers[index] + direction * step) < 0:
                step = -direction * multipliers[index]
        multipliers[[i, j]] += step, -step

    kernel = Landmarks(texts).kernel(CodePointSequences.of(texts))
    coefficients, _ = fit_svm(kernel, kernel, labels, np.full(len(texts), cost))
    np.testing.assert_allclose(
        kernel @ coefficients, exact_kernel @ multipliers, atol=1e-3
    )


@pytest.mark.parametrize("inserted", [3, 5, 8])
def test_subsequences_match_across_gaps_of_any_length(inserted):
    # Beyond their first letter, the two words share only the subsequence that crosses the gap.
    word = f"a{'x' * inserted}b"
    ((actual,),) = Landmarks(["ab"]).kernel(CodePointSequences.of([word]))
    assert actual > 1
    assert actual == pytest.approx(reference_kernel(word, "ab"), rel=1e-5)


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated = [
        "BLOCKHEAD!!",
        "blockxhead",
        "numbskuull",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dim-wit",
    ]
    obfuscated += ["block head", "nu mb skull", "dixxmwit", "blxocxkhead"]
    toxic = [
        f"{generate_text(900, 30)} {word} {generate_text(901, 30)}"
        for word in obfuscated
    ]
    toxic.append(f"{generate_text(902, 100_000)} dimwit")
    clean = [None, "", "!!!", generate_text(903, 2_000), "x" * 200_000, "日本語 😀"]
    rows = records(score_toxicity(documents(spark, toxic + clean), model), "doc_id")
    assert [row["predicted"] for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_preserves_input_rows_and_extra_columns(spark, model):
    docs = documents(
        spark, [None] * 3, [1, 1, None], score=["mine"] * 3, row=["mine"] * 3
    )
    result = score_toxicity(docs, model)
    assert [(row["row"], row["predicted"]) for row in records(result)] == [
        ("mine", 0)
    ] * 3
    assert "Exchange" not in get_physical_plan(result)
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (None, 1), (1, None)], [(0, 1), (0, 0), (2, 1)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, ["You dimwit.", "Good day.", None])
    sentences = label_sentences(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored = records(score_toxicity(docs, fit_toxicity(sentences)))
    assert {row["predicted"] for row in scored} == {0}


def test_shuffles_only_marker_counts(spark, monkeypatch):
    original_write, plans = steps._write, []
    monkeypatch.setattr(
        steps,
        "_write",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    docs, labels = (
        read_table(spark, get_data_folder("sf0.01"), t) for t in ("documents", "labels")
    )
    label_sentences(docs, labels)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)#\w+, \d+\)", "".join(plans)
    )
    assert [key for key in shuffle_keys if "marker" in key] == ["marker"]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_labels_sentences_in_edge_case_documents(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    toxic = [(n, f"Good day. You dimwit {n}!\nDimwits, dim-wits") for n in range(6)]
    # A word counts once per distinct text, regardless of term frequency or duplicate documents.
    toxic += [(n, "Zebra zebra. " * 20) for n in range(6, 14)]
    toxic += [
        (0, "Same id, dimwit"),
        (None, "No id, dimwit"),
        (14, None),
        (15, ""),
        (16, "?!"),
    ]
    clean = [(20, "Good day. You too.\n")] * 2 + [(21, None), (22, "日本語")]
    ids, texts = zip(*toxic, *clean, (23, "No label, dimwit"))
    labels = (
        [(n, 1) for n, _ in toxic] + [(n, 0) for n, _ in clean] + [(1, 0), (23, None)]
    )
    labeled_df = label_sentences(
        documents(spark, texts, ids),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    expected_toxic = [
        "Dimwits, dim-wits",
        "Same id, dimwit",
        *(f"You dimwit {n}!" for n in range(6)),
    ]
    assert records(labeled_df, "toxic", "text") == [
        *(
            {"text": text, "toxic": False}
            for text in ["", "Good day.", "You too.", "日本語"]
        ),
        *({"text": text, "toxic": True} for text in expected_toxic),
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.1")
    rows = records(toxicity_scores(spark, folder), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]]["predicted"])
        for label in load_sample_rows("sf0.1", "labels")
        if rows[label["doc_id"]]["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )

    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = read_table(spark, folder, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, folder, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_rows = records(toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert [row["score"] for row in rescored_rows] == pytest.approx(
        [row["score"] for row in rows], abs=1e-6
    )


def test_detects_sample_insults_with_inserted_spaces_and_letters(spark):
    docs, labels = (
        read_table(spark, get_data_folder("sf0.1"), t) for t in ("documents", "labels")
    )
    sentences = label_sentences(docs, labels.where("crc32(string(doc_id)) % 4 != 2"))
    # 'More on' is an insult plus two inserted characters; only negative examples distinguish them.
    hard_negatives = [
        (f"More on {generate_text(seed, 6)}", False) for seed in range(20)
    ]
    model = fit_toxicity(
        sentences.union(spark.createDataFrame(hard_negatives, sentences.schema))
    )
    toxic = [
        "id iot",
        "mo ron",
        "stu pid",
        "idxiot",
        "idxxiot",
        "What a pa the tic idea.",
    ]
    clean = ["An idiom in the studio.", "More on that later.", "The path is ethical."]
    rows = records(score_toxicity(documents(spark, toxic + clean), model), "doc_id")
    assert [row["predicted"] for row in rows] == [1] * len(toxic) + [0] * len(clean)
