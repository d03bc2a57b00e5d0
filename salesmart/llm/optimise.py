"""L-BFGS optimiser for the smooth loss functions of the small linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    loss_fn: LossFunction, x0: np.ndarray, max_iter: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise a convex function with L-BFGS. ``loss_fn`` must return the loss and its gradient.

    Stops when the relative improvement in the loss falls below ``tolerance``, or after ``max_iter`` iterations.
    """
    x, (loss, gradient) = x0, loss_fn(x0)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * abs(loss) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return x


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the two-loop recursion (Nocedal, "Updating Quasi-Newton Matrices with Limited Storage", 1980)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
