"""A keyed permutation of ``range(size)`` that each task can evaluate without a lookup table or a sort."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from almoner.llm.tasks import derive_keys, splitmix64_mix

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network of minimal bit width, restricted to ``range(size)`` by cycle-walking.

    The network's domain is at most four times ``size``. Out-of-range outputs are fed back through the network, which
    always terminates because each cycle eventually returns to its in-range starting value.
    """

    size: int
    key: int

    def apply(self, indices: np.ndarray) -> np.ndarray:
        round_keys = derive_keys(self.key, _ROUNDS)
        return self._walk(indices, lambda values: self._network(values, round_keys))

    def invert(self, indices: np.ndarray) -> np.ndarray:
        round_keys = derive_keys(self.key, _ROUNDS)[::-1]
        return self._walk(indices, lambda values: self._network(values, round_keys))

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> shift, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right ^ key) & mask)
        return (right << shift) | left
