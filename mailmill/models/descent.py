"""L-BFGS optimiser for smooth, low-dimensional losses where each evaluation is a full table scan."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    curvature: np.ndarray,
    max_passes: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Return the best point found by L-BFGS (Nocedal, 1980) within `max_passes` calls to `loss_fn`.

    `loss_fn` returns the loss and its gradient. `curvature` approximates the diagonal of the Hessian. The
    search stops early once a step's relative decrease in loss is at most `tolerance`.
    """
    x, (loss, gradient) = x0, loss_fn(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_passes - 1):
        step = -step_size * _newton_direction(gradient, history, curvature)
        new_loss, new_gradient = loss_fn(x + step)
        if not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 4
            continue
        if loss - new_loss <= tolerance * abs(loss):
            return x + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return x


def _newton_direction(
    gradient: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= curvature
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ (grad_delta / curvature))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
