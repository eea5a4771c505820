"""Word shingles and their SuperMinHash signatures (Ertl, 2017), computed for batches of texts."""

from collections.abc import Sequence
from itertools import count
from math import isqrt

import numpy as np
from xxhash import xxh3_64_intdigest

from almoner.llm.tasks import derive_keys, splitmix64_mix

_RANK_SHIFT = np.uint64(48)
_UNSET = np.uint64(2**64 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    The text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than ``words_per_shingle``
    words yields a single shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    shingle_size = min(words_per_shingle, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - shingle_size + 1].copy()
    for offset in range(1, shingle_size):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def compute_signatures(sets: Sequence[np.ndarray], size: int, seed: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per non-empty set. A slot's match probability is the Jaccard similarity.

    Each element has its own permutation of the slots, and its candidate value for the j-th slot is the rank j plus a
    random fraction. Each slot keeps the minimum. An element that is the minimum in one slot is less likely to be so in
    another, which lowers the variance below MinHash's. A set exits early once all its slots are filled, since later
    ranks cannot lower them.

    The permutations are affine maps modulo a prime. They are pairwise independent, which is all that the mean and
    variance depend on, and unlike a shuffle they need no table per element.
    """
    num_slots = next(
        n
        for n in count(max(size, 2))
        if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )
    start_key, stride_key, *rank_keys = derive_keys(seed, num_slots + 2)
    elements, set_sizes = np.concatenate(sets), np.array(
        [len(elements) for elements in sets]
    )
    slot = (splitmix64_mix(elements ^ start_key) % np.uint64(num_slots)).astype(
        np.int32
    )
    stride = (splitmix64_mix(elements ^ stride_key) % np.uint64(num_slots - 1)).astype(
        np.int32
    ) + 1

    signatures = np.full((len(sets), num_slots), _UNSET)
    active_sets = np.arange(len(sets))
    row_start = np.repeat(active_sets * num_slots, set_sizes)
    for rank, key in enumerate(rank_keys):
        candidates = (splitmix64_mix(elements ^ key) >> np.uint64(16)) | (
            np.uint64(rank) << _RANK_SHIFT
        )
        np.minimum.at(signatures.reshape(-1), row_start + slot, candidates)
        has_empty_slots = signatures[active_sets].max(axis=1) == _UNSET
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            active_mask = np.repeat(has_empty_slots, set_sizes[active_sets])
            active_sets = active_sets[has_empty_slots]
            elements, slot, stride, row_start = (
                array[active_mask] for array in (elements, slot, stride, row_start)
            )
        slot += stride
        slot -= (slot >= num_slots) * np.int32(num_slots)
    return signatures[:, :size]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH key per signature and band. Keys differ between bands even for equal values.

    Slots are assigned to bands by a fixed permutation. An element's minima fall in evenly spaced slots, so with bands
    of consecutive slots a single shingle of a small set could change every band key.
    """
    permuted = signatures.take(derive_keys(0, signatures.shape[1]).argsort(), axis=1)
    keys = np.arange(num_bands, dtype=np.uint64) * _HASH_MULTIPLIER
    for values in np.moveaxis(permuted.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = splitmix64_mix(keys ^ values)
    return keys.view(np.int64)
