"""Toxicity classification using a subsequence string-kernel SVM with Nystroem landmarks.

A sentence's score is the maximum over its suffixes, one starting at each word, and a document's
score is the maximum over its sentences. The SVM is trained on labelled sentences by
multiple-instance learning (Andrews et al., 2002): each pass represents a sentence by its
highest-scoring suffix and refits. The initial landmarks are stems that cover the toxic sentences,
and the words with the highest loss are added between passes. Virtual examples, toxic suffixes with
inserted characters, widen the margin around toxic words as far as the clean examples allow.
Punctuation within words is removed and spaced-out letters are joined before applying the kernel.
"""

from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    split,
    substring,
    transform,
    xxhash64,
)

from costloom.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    mark_run_starts,
    split_words,
)
from costloom.llm.optimize import fit_svm, minimize
from costloom.llm.steps import (
    Materializer,
    bounded_sample,
    keep,
    apply_text_udf,
    restore_input_columns,
    workspace,
    nest_input_columns,
)
from costloom.llm.string_kernel import (
    MAX_LANDMARK_LENGTH,
    Landmarks,
    CodePointSequences,
)

_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
_STEM_LETTERS = (4, 5, 7)
# A marker must be at least this many times as frequent in toxic texts as in clean ones.
_MARKER_RATIO = 8
_TRAINING_PASSES = 4
_SVM_COST = 0.01
# Text inserted into a virtual example's first word, and its sample weight. ``*`` matches nothing.
_INSERTIONS = {" ": 0.05, "*": 0.05, "**": 0.05, "***": 0.01}


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM with decision function ``kernel @ coefficients + bias`` and Platt scaling."""

    landmarks: Landmarks = field(default_factory=lambda: Landmarks([]))
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -1.0
    slope: float = 4.0
    shift: float = 0.0

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability. Texts without words are scored as clean."""
        words, ends_sentence = _normalize_words(texts)
        suffixes = _build_sequences(words, ends_sentence)
        scores = self.landmarks.weighted_sums(suffixes, self.coefficients) + self.bias
        decisions = np.full(len(texts), min(self.bias, -1.0))
        np.maximum.at(decisions, words.rows, scores)
        return pa.array(
            _sigmoid(self.slope * _compress_margins(decisions) + self.shift)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    The score uses the full text and no other column. Null and empty texts get a low score.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    same names are overwritten.
    """
    score = apply_text_udf(model.probabilities, "text", "double", 4 << 20)
    scored = nest_input_columns(docs, text=text_col).withColumn("score", score)
    predicted = (col("score") >= threshold).cast("int")
    return restore_input_columns(
        scored.withColumn("predicted", predicted), "score", "predicted"
    )


def label_sentences(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Derive sentence-level ``(text, toxic)`` rows from a bounded sample of labelled documents.

    All sentences in a clean document are labelled clean. In a toxic document, sentences containing
    a marker are labelled toxic and the rest are dropped. Null ids and labels are ignored, and
    conflicting document labels resolve to toxic.
    """
    doc_labels = labels.select(
        col(id_col).alias("id"), (col(label_col) == 1).alias("toxic")
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(_sample_per_class(doc_labels, documents_per_class, "id"))
    with workspace(docs.sparkSession, "toxicity") as materialize:
        unique_docs = materialize(
            nest_input_columns(docs, id=id_col, text=text_col)
            .join(sampled_labels, "id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"), xxhash64("text").alias("unit"))
            .select("unit", "toxic", split("text", _SENTENCE_BREAK).alias("sentences"))
        )
        sentences = unique_docs.select(
            "unit", "toxic", explode("sentences").alias("text")
        )
        sentences = materialize(sentences.withColumn("words", _word_lists("text")))
        toxic = _match_toxic_markers(unique_docs, sentences, materialize).select(
            "text", "toxic"
        )
        clean = sentences.where("NOT toxic").select("text", "toxic")
        return keep(toxic.union(clean).distinct(), "sentences")


def fit_toxicity(
    sentences: DataFrame, *, sentences_per_class: int = 100_000, landmarks: int = 48
) -> ToxicityModel:
    """Fit a model on at most ``sentences_per_class`` distinct ``(text, toxic)`` rows per class.

    The SVM trains on every sampled sentence that contains a word; rows with nulls are ignored. Set
    ``landmarks`` to roughly the number of toxic word families; scoring time grows linearly with it.
    If either class has no examples, the returned model gives every text the same low score.
    """
    distinct = (
        sentences.select("text", col("toxic").cast("boolean")).dropna().distinct()
    )
    with workspace(sentences.sparkSession, "toxicity") as materialize:
        sample = _sample_per_class(
            materialize(distinct), sentences_per_class, "text"
        ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
    return _fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), landmarks)


def _sample_per_class(df: DataFrame, limit: int, key: str) -> DataFrame:
    toxic, clean = (
        bounded_sample(df.where(cond), limit, key) for cond in ("toxic", "NOT toxic")
    )
    return toxic.union(clean)


def _word_lists(text_col: Column | str) -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        words, _ = _normalize_words(texts)
        sizes = np.bincount(words.rows, minlength=len(texts))
        return to_list_array(words.distinct.take(words.ids), sizes)

    return array_distinct(apply_text_udf(tokenize, text_col, "array<string>"))


def _candidate_markers(word: Column) -> Column:
    stems = (substring(word, 1, length) for length in _STEM_LETTERS)
    return array(*stems, concat(word, lit(" ")))


def _match_toxic_markers(
    docs: DataFrame, sentences: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return sentences of toxic documents that contain a marker, with their highest ``evidence``.

    A marker is a word or prefix that is far more frequent in toxic documents than in clean ones.
    Its evidence measures how unlikely that is by chance. It must reach the maximum expected by
    chance across all candidates or, if there are too few labels, be close to the highest observed.
    A marker is ignored if the same document has a much stronger one, because near-duplicates of a
    toxic text also share harmless words.
    """
    words = docs.select(
        "toxic", _word_lists(array_join("sentences", " ")).alias("words")
    )
    candidates = array_distinct(flatten(transform("words", _candidate_markers)))
    word_counts = dict(sentences.groupBy("toxic").agg(F.sum(F.size("words"))).collect())
    n_toxic = word_counts.get(True, 0) + 1
    n_clean = word_counts.get(False, 0) + 1
    surprisal = log((n_toxic + n_clean) / n_toxic)
    markers = materialize(
        words.select("toxic", explode(candidates).alias("marker"))
        .groupBy("marker")
        .agg(expr("count_if(toxic) AS hits"), expr("count_if(NOT toxic) AS misses"))
        .where(f"hits * {n_clean} >= misses * {_MARKER_RATIO * n_toxic}")
        .selectExpr(
            "marker", f"hits * hits / (hits + 4 * misses) * {surprisal}D AS evidence"
        )
    )
    min_evidence = markers.selectExpr(
        "least(ln(count(*)), 0.7D * max(evidence))"
    ).first()[0]
    # Materialize so Spark knows this small table's actual size and broadcasts it if it fits.
    strong_markers = materialize(markers.where(col("evidence") >= min_evidence))
    return (
        sentences.where("toxic")
        .withColumn("word", explode("words"))
        .withColumn("marker", explode(_candidate_markers(col("word"))))
        .join(strong_markers, "marker")
        .groupBy("unit", "text", "toxic")
        .agg(F.max("evidence").alias("evidence"))
        .withColumn("best", F.max("evidence").over(Window.partitionBy("unit")))
        .where("3 * evidence >= best")
    )


def _fit(texts: pa.Array, labels: np.ndarray, n_landmarks: int) -> ToxicityModel:
    words, ends_sentence = _normalize_words(texts)
    row_starts = np.flatnonzero(mark_run_starts(words.rows))
    is_toxic = labels[words.rows[row_starts]]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    suffixes = _build_sequences(words, ends_sentence)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]

    def find_top_suffixes(
        landmarks: Landmarks, coefficients: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = landmarks.weighted_sums(suffixes, coefficients)
        maxima = np.maximum.reduceat(scores, row_starts)
        max_idx = np.flatnonzero(
            scores == np.repeat(maxima, np.diff(row_starts, append=len(scores)))
        )
        return max_idx[mark_run_starts(words.rows[max_idx])], maxima

    terms = _select_covering_stems(words, labels, n_landmarks - n_landmarks // 3)
    landmarks = Landmarks(terms)
    top_idx, _ = find_top_suffixes(
        landmarks, 1 / landmarks.kernel(CodePointSequences.of(terms)).diagonal()
    )
    clean_idx = top_idx[~is_toxic]
    for passes_left in reversed(range(_TRAINING_PASSES)):
        toxic_idx = top_idx[is_toxic]
        clean_idx = np.union1d(clean_idx, top_idx[~is_toxic])
        examples = [(suffixes.take(clean_idx), -1.0), (suffixes.take(toxic_idx), 1.0)]
        for insertion, weight in _INSERTIONS.items():
            augmented = _obfuscate_sequences(
                suffixes.take(toxic_idx), word_lengths[toxic_idx], insertion
            )
            examples.append((augmented, weight))
        landmarks = Landmarks(terms)
        coefficients, bias = _fit_weighted_svm(landmarks, examples)
        top_idx, scores = find_top_suffixes(landmarks, coefficients)
        if passes_left:
            losses = np.maximum(1 - np.where(is_toxic, 1, -1) * (scores + bias), 0) ** 2
            high_loss_words = _rank_words_by_weight(
                words.distinct.take(words.ids[top_idx]), losses
            )
            n_to_add = (n_landmarks - len(terms)) // passes_left
            terms = (
                terms
                + [word for word in high_loss_words if word not in terms][:n_to_add]
            )
    return ToxicityModel(
        landmarks, coefficients, bias, *_fit_sigmoid(scores + bias, is_toxic)
    )


def _fit_weighted_svm(
    landmarks: Landmarks, examples: list[tuple[CodePointSequences, float]]
) -> tuple[np.ndarray, float]:
    """Fit an SVM on ``(sequences, weight)`` groups. Negative weights mark clean examples."""
    kernel = np.vstack([landmarks.kernel(group) for group, _ in examples])
    weights = np.concatenate(
        [np.full(len(group.starts), weight) for group, weight in examples]
    )
    landmark_kernel = landmarks.kernel(CodePointSequences.of(landmarks.texts))
    return fit_svm(
        kernel, landmark_kernel, np.sign(weights), _SVM_COST * np.abs(weights)
    )


def _rank_words_by_weight(words: pa.Array, weights: np.ndarray) -> list[str]:
    """Return distinct words as landmark strings by descending total weight, omitting zeros."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    encoded = pc.utf8_slice_codeunits(
        terminated, 0, MAX_LANDMARK_LENGTH
    ).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), weights)
    ranked_idx = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    return encoded.dictionary.take(ranked_idx).to_pylist()


def _select_covering_stems(
    words: TokenizedTexts, labels: np.ndarray, limit: int
) -> list[str]:
    """Select word prefixes as landmarks by greedy set cover of the toxic sentences."""
    vocab = pc.binary_join_element_wise(words.distinct, "", " ")
    in_toxic = labels[words.rows]
    toxic_ids, inverse = np.unique(words.ids[in_toxic], return_inverse=True)
    clean_counts = np.bincount(words.ids[~in_toxic], minlength=len(vocab))
    # Try longer stems first so that ties go to the most specific stem.
    sizes = range(MAX_LANDMARK_LENGTH, 2, -1)
    stems = pa.concat_arrays(
        [pc.utf8_slice_codeunits(vocab.take(toxic_ids), 0, size) for size in sizes]
    )
    stems = stems.dictionary_encode()
    stem_ids, clean_hits = stems.indices.to_numpy().reshape(len(sizes), -1), 0
    for size in sizes:
        matches = pc.index_in(
            pc.utf8_slice_codeunits(vocab, 0, size), stems.dictionary
        ).fill_null(-1)
        counts = np.bincount(
            matches.to_numpy() + 1, clean_counts, len(stems.dictionary) + 1
        )
        clean_hits = np.maximum(clean_hits, counts[1:])

    selected, rows = [], words.rows[in_toxic]
    while len(selected) < limit and len(rows):
        word_counts = np.bincount(inverse, minlength=len(toxic_ids))
        toxic_hits = np.max(
            [np.bincount(ids, word_counts, len(clean_hits)) for ids in stem_ids], axis=0
        )
        best = np.argmax(toxic_hits - clean_hits)
        if selected and toxic_hits[best] <= clean_hits[best]:
            break
        selected.append(stems.dictionary[best].as_py())
        is_uncovered = ~np.isin(rows, rows[(stem_ids == best).any(axis=0)[inverse]])
        rows = rows[is_uncovered]
        inverse = inverse[is_uncovered]
    return selected


def _obfuscate_sequences(
    sequences: CodePointSequences, word_lengths: np.ndarray, insertion: str
) -> CodePointSequences:
    """Insert ``insertion`` at a random position in each sequence's first word, then truncate."""
    width = 2 * MAX_LANDMARK_LENGTH
    inserted = CodePointSequences.of([insertion]).letters
    insert_pos = np.random.default_rng(0).integers(1, np.maximum(word_lengths, 2))[
        :, None
    ]
    offsets = np.arange(width) - insert_pos
    source_idx = (
        sequences.starts[:, None]
        + np.arange(width)
        - np.clip(offsets, 0, len(inserted))
    )
    code_points = np.where(
        (offsets >= 0) & (offsets < len(inserted)),
        inserted.take(offsets, mode="clip"),
        sequences.letters.take(source_idx, mode="clip"),
    )
    starts = width * np.arange(len(insert_pos))
    sizes = np.minimum(sequences.stops - sequences.starts + len(inserted), width)
    return CodePointSequences(code_points.ravel(), starts, starts + sizes)


def _fit_sigmoid(decisions: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit the slope and intercept for Platt scaling, smoothing the targets by class size."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design = np.column_stack([_compress_margins(decisions), np.ones(len(decisions))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design @ params
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return loss, design.T @ (_sigmoid(logits) - targets)

    return minimize(objective, np.array([1.0, 0.0]), steps=50).tolist()


def _compress_margins(decisions: np.ndarray) -> np.ndarray:
    """Apply arcsinh, since decision values far beyond the margin add little information."""
    return np.arcsinh(decisions)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _normalize_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return non-empty lowercase alphanumeric tokens and a mask of those that end a sentence."""
    tokens = split_words(texts)
    decoded = pa.array(
        [word.decode(errors="ignore") for word in as_bytes(tokens.distinct)],
        pa.string(),
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(decoded), r"[^\pL\pN]+", "")
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[tokens.ids]
    ids = tokens.ids[is_word]
    rows = tokens.rows[is_word]
    has_terminator = pc.is_in(
        pc.utf8_slice_codeunits(decoded, -1), pa.array(list(".!?"))
    )
    ends_sentence = has_terminator.to_numpy(zero_copy_only=False)[ids] | np.roll(
        mark_run_starts(rows), -1
    )
    return TokenizedTexts(normalized, ids, rows), ends_sentence


def _build_sequences(
    words: TokenizedTexts, ends_sentence: np.ndarray
) -> CodePointSequences:
    """Build one suffix per word, running from that word to the end of its sentence.

    A space follows every word, except within runs of three or more single-character words.
    """
    vocab = CodePointSequences.of(
        pc.binary_join_element_wise(words.distinct, "", " ").to_numpy(False)
    )
    sizes = vocab.stops - vocab.starts
    code_points = to_list_array(vocab.letters, sizes).take(words.ids).flatten()
    sizes = sizes[words.ids]

    single_char_idx = np.flatnonzero(sizes == 2)
    is_run_start = mark_run_starts(
        single_char_idx - np.arange(len(single_char_idx)), words.rows[single_char_idx]
    )
    run_ids = np.cumsum(is_run_start)
    is_joined = np.zeros(len(sizes), bool)
    is_joined[single_char_idx] = (np.bincount(run_ids)[run_ids] > 2) & ~np.roll(
        is_run_start, -1
    )
    code_points = np.delete(code_points.to_numpy(), np.cumsum(sizes)[is_joined] - 1)
    offsets = sizes_to_offsets(sizes - is_joined)
    end_idx = np.flatnonzero(ends_sentence & ~is_joined)
    return CodePointSequences(
        code_points,
        offsets[:-1],
        np.repeat(offsets[end_idx + 1], np.diff(end_idx, prepend=-1)),
    )
