"""Solve the restricted master LP over the packing configurations generated so far."""

from collections import Counter
from collections.abc import Iterable
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]

_NUMERICAL_TOLERANCE = 1e-7
# Number of rank-one updates to the basis inverse that are buffered and then applied as one matrix product.
_MAX_PENDING_UPDATES = 48
# Partial pricing: pivots choose among this many top candidates per length before all configurations are repriced.
_CANDIDATES_PER_LENGTH = 4


class RestrictedMasterProblem:
    """Linear program that covers a length histogram exactly with the smallest total amount of known configurations.

    The basis holds one configuration per length. Simplex pivots bring in improving configurations, and each solve
    warm-starts from the previous basis. The initial pool includes those ``initial_configurations`` for which the
    histogram has enough pieces.
    """

    def __init__(
        self, counts: np.ndarray, initial_configurations: Iterable[Configuration] = ()
    ) -> None:
        self._capacity = len(counts) - 1
        self._lengths = np.flatnonzero(counts)
        self._in_use: list[Configuration] = [
            (length,) for length in self._lengths.tolist()
        ]
        feasible = (
            lengths
            for lengths in initial_configurations
            if all(counts[n] >= k for n, k in Counter(lengths).items())
        )
        self.known = dict.fromkeys(chain(self._in_use, feasible))
        self._inverse = _BasisInverse(len(self._lengths))
        # Perturb the counts slightly to break ties in the ratio test and prevent cycling.
        self._amounts = counts[self._lengths] * (
            1 + 1e-10 * np.random.default_rng(0).random(len(self._lengths))
        )

    @property
    def prices(self) -> np.ndarray:
        """Dual prices indexed by length: the marginal cost, in sequences, of one more piece."""
        prices = np.zeros(self._capacity + 1)
        prices[self._lengths] = np.maximum(self._inverse.sum_of_rows(), 0)
        return prices

    def improved_by(
        self, configurations: Iterable[Configuration], target: float = 0
    ) -> dict[Configuration, float]:
        """Add configurations and return the optimal amounts, stopping early once their sum is at most ``target``."""
        self.known.update(dict.fromkeys(configurations))
        pool = _FlattenedConfigurations(list(self.known), self._lengths)
        while (
            self._amounts.sum() > target
            and (gains := pool.sums(self._inverse.sum_of_rows()) - 1).max()
            > _NUMERICAL_TOLERANCE
        ):
            top_indices = np.argsort(-gains, kind="stable")[
                : _CANDIDATES_PER_LENGTH * len(self._lengths)
            ]
            self._exchange_among(
                [pool.configurations[index] for index in top_indices],
                gains[top_indices],
                target,
            )
        return {
            config: amount
            for config, amount in zip(self._in_use, self._amounts.tolist(), strict=True)
            if amount > 0
        }

    def _exchange_among(
        self, configurations: list[Configuration], gains: np.ndarray, target: float
    ) -> None:
        """Repeatedly pivot in the candidate with the best gain per reference weight (Devex pricing; Harris, 1973)."""
        candidates = _FlattenedConfigurations(configurations, self._lengths)
        devex_weights = np.ones(len(configurations))
        while gains.max() > _NUMERICAL_TOLERANCE and self._amounts.sum() > target:
            entering = int(
                (
                    np.where(gains > _NUMERICAL_TOLERANCE, gains, 0) / devex_weights
                ).argmax()
            )
            leaving, row = self._exchange(candidates.of(entering))
            self._in_use[leaving] = configurations[entering]
            pivot_row = candidates.sums(row)
            gains -= gains[entering] * pivot_row
            devex_weights = np.clip(
                np.abs(pivot_row) * devex_weights[entering],
                devex_weights,
                1 / _NUMERICAL_TOLERANCE,
            )

    def _exchange(self, length_indices: np.ndarray) -> tuple[int, np.ndarray]:
        """Pivot a configuration into the basis, choosing the one that leaves by the minimum ratio test.

        Returns:
            The basis index of the leaving configuration, and the updated row of the inverse at that index.
        """
        direction = self._inverse.sum_of_columns(length_indices)
        decreasing = np.flatnonzero(direction > _NUMERICAL_TOLERANCE)
        leaving = decreasing[
            (self._amounts[decreasing] / direction[decreasing]).argmin()
        ]
        step = self._amounts[leaving] / direction[leaving]
        row = self._inverse.row(leaving) / direction[leaving]
        self._amounts = np.maximum(self._amounts - step * direction, 0)
        self._amounts[leaving] = step
        direction[leaving] -= 1
        self._inverse.subtract_product(direction, row)
        return leaving, row


class _FlattenedConfigurations:
    """Configurations concatenated into one array, with each piece stored as an index into ``lengths``."""

    def __init__(
        self, configurations: list[Configuration], lengths: np.ndarray
    ) -> None:
        self.configurations = configurations
        self._places = np.searchsorted(
            lengths, np.fromiter(chain.from_iterable(configurations), int)
        )
        self._bounds = np.cumsum([0, *map(len, configurations)])

    def of(self, index: int) -> np.ndarray:
        return self._places[self._bounds[index] : self._bounds[index + 1]]

    def sums(self, length_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(length_values[self._places], self._bounds[:-1])


class _BasisInverse:
    """The inverse of the basis, stored as a dense matrix minus a buffer of pending rank-one updates."""

    def __init__(self, size: int) -> None:
        self._matrix, self._waiting = np.eye(size), 0
        self._columns, self._rows = np.empty((2, _MAX_PENDING_UPDATES, size))

    def row(self, index: int) -> np.ndarray:
        return (
            self._matrix[index]
            - self._columns[: self._waiting, index] @ self._rows[: self._waiting]
        )

    def sum_of_columns(self, indices: np.ndarray) -> np.ndarray:
        pending = (
            self._rows[: self._waiting, indices].sum(axis=1)
            @ self._columns[: self._waiting]
        )
        return self._matrix[:, indices].sum(axis=1) - pending

    def sum_of_rows(self) -> np.ndarray:
        return (
            self._matrix.sum(axis=0)
            - self._columns[: self._waiting].sum(axis=1) @ self._rows[: self._waiting]
        )

    def subtract_product(self, column: np.ndarray, row: np.ndarray) -> None:
        self._columns[self._waiting], self._rows[self._waiting] = column, row
        self._waiting += 1
        if self._waiting == _MAX_PENDING_UPDATES:
            self._matrix -= self._columns.T @ self._rows
            self._waiting = 0
