"""Optimizers for fitting small convex models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_EXAMPLE_BATCH_SIZE = 8192


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with backtracking line search.

    ``objective`` must return its value and its gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=12)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad <= 1e-12:
            break
        history.append((delta_x, delta_grad))
        x = x + delta_x
        value = new_value
        gradient = new_gradient
    return x


def fit_svm(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
    steps: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit a Nystroem SVM and return the landmark coefficients and the bias.

    ``kernel`` is the example-by-landmark kernel matrix, and ``landmark_kernel`` is the
    landmark-by-landmark one. The squared hinge loss is minimized in the span of the landmarks using
    Newton's method (Chapelle, 2007).
    """
    scale = np.append(1 / landmark_kernel.diagonal(), 1)
    penalty = np.pad(landmark_kernel, (0, 1)) * scale * scale[:, None]

    def hinge_losses(params: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (kernel @ (params * scale)[:-1] + params[-1]), 0)

    def loss(params: np.ndarray) -> float:
        return params @ penalty @ params + costs @ hinge_losses(params) ** 2

    params = np.zeros(len(scale))
    for _ in range(steps):
        active_set = np.flatnonzero(hinge_losses(params))
        hessian = penalty.copy()
        rhs = 0
        for rows in np.array_split(
            active_set, len(active_set) // _EXAMPLE_BATCH_SIZE + 1
        ):
            design = np.pad(kernel[rows], ((0, 0), (0, 1)), constant_values=1) * scale
            hessian += (design.T * costs[rows]) @ design
            rhs += design.T @ (costs[rows] * labels[rows])
        direction, prev_loss = np.linalg.lstsq(hessian, rhs)[0] - params, loss(params)
        candidates = (
            params + step_size * direction for step_size in 0.5 ** np.arange(20)
        )
        params = next(
            (candidate for candidate in candidates if loss(candidate) < prev_loss),
            params,
        )
        if loss(params) > prev_loss * (1 - 1e-9):
            break
    return (params * scale)[:-1], float(params[-1])


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (alpha - delta_grad @ result / (delta_x @ delta_grad)) * delta_x
    return result
