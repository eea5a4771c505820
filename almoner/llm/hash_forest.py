"""An LSH forest index over one shard of vectors (Bawa, Condie and Ganesan, "LSH Forest", 2005)."""

import numpy as np

from almoner.llm.tasks import concat_ranges

HASH_BITS = 48
MAX_TREES = 1 << (63 - HASH_BITS)

_HASH_BATCH_SIZE = 512


class HashForest:
    """An LSH forest that stores each tree as a sorted array of random-hyperplane hashes.

    Hashes with a common prefix form a contiguous range. Each hash is prefixed with its tree index, so all trees share
    one array and can be searched in a single call.
    """

    def __init__(self, matrix: np.ndarray, norms: np.ndarray, trees: int, seed: int):
        self._matrix = matrix
        self._norms = norms
        self._trees = trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], trees * HASH_BITS), np.float32
        )
        hashes = self.hash_strings(matrix).T.copy()
        order = hashes.argsort(axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def hash_strings(self, matrix: np.ndarray) -> np.ndarray:
        """Return one hash per vector and tree."""
        hashes = np.zeros((len(matrix), self._trees, 8), np.uint8)
        for start in range(0, len(matrix), _HASH_BATCH_SIZE):
            sign_bits = (
                matrix[start : start + _HASH_BATCH_SIZE].astype(np.float32)
                @ self._planes
                > 0
            )
            packed = np.packbits(sign_bits).reshape(len(sign_bits), self._trees, -1)
            hashes[start : start + len(sign_bits), :, : HASH_BITS // 8] = packed
        return hashes.view("<i8")[:, :, 0] | (np.arange(self._trees) << HASH_BITS)

    def search(
        self,
        query: np.ndarray,
        norm: float,
        hashes: np.ndarray,
        k: int,
        recall: float,
        excluded_rows: slice,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the approximate ``k`` nearest rows, their cosine similarities and the number of rows scored.

        The search starts at the longest prefix match with the query's hashes, then shortens the prefix one bit at a
        time across all trees, scoring new candidates. Candidates are not capped: the search stops once any row as close
        as the k-th would have been found with probability ``recall``, or at the root, where all rows are candidates.
        Ties are broken by the lower row index.
        """
        low = high = self._strings.searchsorted(hashes)
        adjacent_hashes = self._strings.take([low - 1, low], mode="clip")
        longest_match = HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()

        is_unvisited = np.ones(len(self._matrix), bool)
        is_unvisited[excluded_rows] = False
        rows = np.zeros(0, int)
        cosines = np.zeros(0)
        num_scored = 0
        for depth in range(longest_match, -1, -1):
            suffix_mask = (1 << (HASH_BITS - depth)) - 1
            bounds = self._strings.searchsorted(
                [hashes & ~suffix_mask, (hashes | suffix_mask) + 1]
            )
            is_candidate = np.zeros(len(self._matrix), bool)
            is_candidate[
                self._rows[
                    concat_ranges(np.append(bounds[0], high), np.append(low, bounds[1]))
                ]
            ] = True
            low, high = bounds
            new_rows = np.flatnonzero(is_candidate & is_unvisited)
            is_unvisited[new_rows], num_scored = False, num_scored + len(new_rows)
            # Compute row by row instead of using BLAS, so identical vectors get identical scores at any position.
            products = np.einsum("ij,j->i", self._matrix.take(new_rows, axis=0), query)
            rows, cosines = _select_top_k(
                np.append(rows, new_rows),
                np.append(cosines, products / (self._norms[new_rows] * norm)),
                k,
            )
            if len(rows) == k and self._chance_of_meeting(cosines[-1], depth) >= recall:
                break
        return rows, cosines, num_scored

    def _chance_of_meeting(self, cosine: float, depth: int) -> float:
        bit_collision_prob = 1 - np.arccos(min(max(cosine, -1), 1)) / np.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._trees


def _select_top_k(
    rows: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
        rows = rows[meets_cutoff]
        cosines = cosines[meets_cutoff]
    order = np.lexsort((rows, -cosines))[:k]
    return rows[order], cosines[order]
