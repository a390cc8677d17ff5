"""Score elements as boilerplate using learned weights for the tokens in class, id and role."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.optimize import minimize

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_COMPOUND_PART_LENGTH = 16


def tokenize_names(names: str) -> set[str]:
    """Split names like ``site-header`` or ``topAds`` into lowercase tokens without a trailing s."""
    return {token.lower().removesuffix("s") or "s" for token in _WORD.findall(names)}


@dataclass(frozen=True)
class NameWeights:
    """Each name token's contribution to the log odds that an element is boilerplate."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, names: Sequence[str], is_boilerplate: np.ndarray, l2_penalty: float = 0.1
    ) -> Self:
        """Fit a logistic regression with no intercept, so that unknown tokens are neutral."""
        token_lists = pa.array(
            [sorted(tokenize_names(element_names)) for element_names in names],
            pa.list_(pa.string()),
        )
        row_indices = pc.list_parent_indices(token_lists).to_numpy()
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = np.bincount(row_indices, weights[token_ids], len(names))
            loss = np.sum(np.logaddexp(0, logits) - is_boilerplate * logits)
            errors = (1 + np.tanh(logits / 2)) / 2 - is_boilerplate
            gradient = np.bincount(token_ids, errors[row_indices], vocab_size)
            return (
                loss + l2_penalty * weights @ weights / 2,
                gradient + l2_penalty * weights,
            )

        fitted_weights = minimize(objective, np.zeros(vocab_size), steps=100)
        return cls(dict(zip(encoded.dictionary.to_pylist(), fitted_weights.tolist())))

    def odds(self, names: str) -> float:
        """Return the maximum token weight, so that ``post-share-box`` scores the same as ``share``.

        An out-of-vocabulary token has weight 0 unless it is a compound of two known tokens.
        """
        return max(map(self._weight, tokenize_names(names)), default=0.0)

    def _weight(self, token: str) -> float:
        weights = self.weights
        if token in weights:
            return weights[token]
        splits = (
            (token[:pos], token[pos:])
            for pos in range(2, min(len(token) - 1, _MAX_COMPOUND_PART_LENGTH))
        )
        return next(
            (
                max(weights[a], weights[b])
                for a, b in splits
                if {a, b} <= weights.keys()
            ),
            0.0,
        )
