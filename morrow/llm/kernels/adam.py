"""Dense and sparse Adam optimizers used by the model training workers."""

import numpy as np

MOMENTUM, SCALE_DECAY = 0.9, 0.99


class Adam:
    """Gradient descent with per-parameter step sizes (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, floor: float):
        """``floor`` is Adam's epsilon. Gradients far below it take smaller steps, which damps rare features."""
        self.parameters = parameters
        self.floor = floor
        self.steps = 0
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step using ``gradient``."""
        self.steps += 1
        self.mean += (
            (1 - MOMENTUM) / (1 - MOMENTUM**self.steps) * (gradient - self.mean)
        )
        self.square += (
            (1 - SCALE_DECAY)
            / (1 - SCALE_DECAY**self.steps)
            * (gradient * gradient - self.square)
        )
        self.parameters -= (
            learning_rate * self.mean / (np.sqrt(self.square) + self.floor)
        )


class SparseAdam:
    """Adam for a matrix with row-sparse gradients. Rows outside a step, and their moments, are left unchanged."""

    def __init__(self, matrix: np.ndarray, floor: float):
        self.floor, self.steps = floor, 0
        self.tables = (
            matrix,
            np.zeros(matrix.shape, matrix.dtype),
            np.zeros(matrix.shape, matrix.dtype),
        )
        # Writing a row back is much faster when it is viewed as a single void scalar.
        self.whole_row = np.dtype((np.void, matrix.strides[0]))

    def step(
        self, row_indices: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one descent step to ``row_indices``, which must be unique. ``gradient`` has one row per index."""
        values, first_moment, second_moment = (
            table.take(row_indices, axis=0) for table in self.tables
        )
        optimizer = Adam(values, self.floor)
        optimizer.mean, optimizer.square, optimizer.steps = (
            first_moment,
            second_moment,
            self.steps,
        )
        optimizer.step(gradient, learning_rate)
        self.steps = optimizer.steps
        for table, updated in zip(self.tables, (values, first_moment, second_moment)):
            table.view(self.whole_row).put(row_indices, updated.view(self.whole_row))
