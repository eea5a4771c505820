"""Non-negative least squares for a very wide sparse matrix with only a few nonzero entries per column."""

from typing import NamedTuple

import numpy as np

# Computing gradients for all patterns is the bottleneck, so each full pass builds a shortlist and adds several from it.
_SHORTLIST, _TAKEN_PER_PASS = 4096, 24

_LINEAR_DEPENDENCE_TOLERANCE = 1e-9


class Patterns(NamedTuple):
    """Sparse patterns, one per row. Each use of a pattern supplies ``times[row, i]`` units of item ``items[row, i]``."""

    items: np.ndarray
    times: np.ndarray


def fit_pattern_counts(
    patterns: Patterns, demand: np.ndarray, weights: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the counts ``x >= 0`` that minimise ``sum(weights * (demand - supplied(x)) ** 2)``.

    Uses the Lawson-Hanson active-set method. The solution has at most as many patterns as there are items, so rounding
    the counts adds little error. Stops when no inactive pattern's gradient, divided by the pattern's norm, exceeds
    ``tolerance``.
    """
    norms = np.sqrt((weights[patterns.items] * patterns.times**2).sum(axis=1))
    items = patterns.items.T.copy()
    coeffs = (patterns.times.T / norms).copy()
    active_set = _ActiveSet(patterns, weights)

    def compute_gradients(
        candidate_items: np.ndarray, candidate_coeffs: np.ndarray
    ) -> np.ndarray:
        return np.einsum(
            "ij,ij->j",
            (weights * (demand - active_set.supplied())).take(candidate_items),
            candidate_coeffs,
        )

    for _ in demand:
        gradients = compute_gradients(items, coeffs)
        gradients[active_set.chosen] = 0
        if gradients.max() <= tolerance:
            break
        shortlist = np.flatnonzero(
            gradients >= max(tolerance, np.sort(gradients)[-_SHORTLIST:][0])
        )
        candidate_items, candidate_coeffs = items[:, shortlist], coeffs[:, shortlist]
        for _ in range(_TAKEN_PER_PASS):
            gradients = compute_gradients(candidate_items, candidate_coeffs)
            best = int(gradients.argmax())
            if gradients[best] <= tolerance:
                break
            active_set.add(shortlist[best], gradients[best] * norms[shortlist[best]])
            candidate_coeffs[:, best] = 0
    counts = np.zeros(len(norms))
    counts[active_set.chosen] = active_set.counts
    return counts


class _ActiveSet:
    """The active patterns and their least-squares counts, all positive.

    ``_factor`` times its transpose is the inverse of their Gram matrix. Updating it when a pattern is added or removed
    takes quadratic time, compared with cubic time to solve from scratch.
    """

    def __init__(self, patterns: Patterns, weights: np.ndarray):
        (self._items, self._times), self._weights = patterns, weights
        self._factor = np.zeros((len(weights) + 1, len(weights) + 1))
        self.chosen = np.zeros(0, int)
        self.counts = np.zeros(0)

    def supplied(self) -> np.ndarray:
        amounts = self._times[self.chosen] * self.counts[:, None]
        return np.bincount(
            self._items[self.chosen].ravel(), amounts.ravel(), len(self._weights)
        )

    def add(self, pattern: int, gradient: float) -> None:
        """Add a pattern and refit, unless it is linearly dependent on the active patterns."""
        size = len(self.chosen)
        column = np.bincount(
            self._items[pattern], self._times[pattern], len(self._weights)
        )
        weighted = column * self._weights
        factor = self._factor[:size, :size]
        projection = (
            weighted[self._items[self.chosen]] * self._times[self.chosen]
        ).sum(axis=1) @ factor
        schur_complement = weighted @ column - projection @ projection
        if schur_complement <= _LINEAR_DEPENDENCE_TOLERANCE:
            return
        direction = np.append(-(factor @ projection), 1.0)
        self._factor[size, :size] = 0
        self._factor[: size + 1, size] = direction / np.sqrt(schur_complement)
        self.chosen, self.counts = np.append(self.chosen, pattern), np.append(
            self.counts, 0.0
        )
        self._move_towards(self.counts + direction * gradient / schur_complement)

    def _move_towards(self, optimum: np.ndarray) -> None:
        """Step towards ``optimum`` until a count reaches zero, drop that pattern, and repeat with the new optimum."""
        while len(negative := np.flatnonzero(optimum < 0)):
            step_sizes = self.counts[negative] / (
                self.counts[negative] - optimum[negative]
            )
            self.counts = self.counts + step_sizes.min() * (optimum - self.counts)
            optimum = self._drop(negative[step_sizes.argmin()], optimum)
        self.counts = optimum

    def _drop(self, position: int, optimum: np.ndarray) -> np.ndarray:
        """Remove the pattern at ``position`` and return the updated optimum.

        A Householder reflection zeroes the pattern's row of the factor except in the last column, which is dropped.
        """
        factor = self._factor[: len(self.chosen), : len(self.chosen)]
        row = factor[position].copy()
        optimum = optimum - factor @ row * (optimum[position] / (row @ row))
        row[-1] += np.copysign(np.linalg.norm(row), row[-1])
        factor -= np.outer(factor @ row, row * (2 / (row @ row)))
        for values in (factor, self.chosen, self.counts, optimum):
            values[position] = values[-1]
        self.chosen, self.counts = self.chosen[:-1], self.counts[:-1]
        return optimum[:-1]
