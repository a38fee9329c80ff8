"""L-BFGS optimiser for small models fitted on a bounded sample."""

import collections
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def _compute_search_direction(
    gradient: np.ndarray, history: collections.deque
) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimise(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise ``objective``, which returns a positive loss and its gradient, using L-BFGS.

    Stops once a step's relative decrease in loss is at most ``tolerance``.
    """
    history = collections.deque(maxlen=_HISTORY_SIZE)
    params, (loss, gradient) = initial_params, objective(initial_params)
    while True:
        step = _compute_search_direction(gradient, history)
        while True:
            if np.linalg.norm(step) < _MIN_STEP_SIZE:
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        if loss - new_loss <= tolerance * loss:
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
