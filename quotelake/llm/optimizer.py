"""Gradient descent optimizers shared by the lightweight classifiers."""

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero over ``steps``. Updates arrays in place."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= np.sqrt(1 - _MEMORY**self._taken) / (1 - _MOMENTUM**self._taken)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


class SparseAdaGrad:
    """Proximal AdaGrad (Duchi et al., 2011) with a group lasso penalty on the L2 norm of each row.

    Each row's step size is multiplied by its scale, and its penalties are divided by it. ``ridge`` is the relative
    strength of an added squared L2 penalty, which spreads weight across correlated rows. Updates ``values`` in place.
    """

    def __init__(
        self, values: np.ndarray, scales: np.ndarray, ridge: float = 0.0
    ) -> None:
        self._scales = scales.astype(values.dtype)
        self._ridge = ridge
        self.values = values
        self._energies = np.ones(len(values), values.dtype)

    def step(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        penalties: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply a gradient step to ``rows``, which must be distinct, then soft-threshold each row by its penalty."""
        gradients = gradients.astype(self.values.dtype, order="C")
        squared_grad_sums = self._energies[rows] + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        step_sizes = learning_rate / np.sqrt(squared_grad_sums)
        updated = (
            self.values.take(rows, axis=0)
            - (step_sizes * self._scales[rows])[:, None] * gradients
        )
        norms = np.sqrt(np.einsum("ij,ij->i", updated, updated))
        shrinkage = step_sizes * penalties.astype(updated.dtype)
        updated *= (
            np.maximum(1 - shrinkage / (norms + 1e-12), 0)
            / (1 + self._ridge * shrinkage)
        )[:, None]
        self.values[rows], self._energies[rows] = updated, squared_grad_sums
