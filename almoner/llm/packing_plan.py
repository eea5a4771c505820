"""Compute sequence packing patterns and their repeat counts from the length histogram alone.

The method is non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Its cost depends on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

from almoner.llm.nnls import Patterns, fit_pattern_counts

# Bounds memory use: the fit holds capacity ** 2 / 12 patterns and a capacity-by-capacity matrix.
MAX_CAPACITY = 4096

# The piece lengths in one sequence, in descending order.
Pattern = tuple[int, ...]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to pack all pieces in ``histogram`` (length to count).

    Repeat counts of the patterns that fill a sequence exactly are fitted to the histogram, rounded, and capped by the
    pieces available. The remaining pieces are packed by best-fit decreasing or by least slack, whichever needs fewer
    sequences.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    patterns = enumerate_full_patterns(capacity)
    # Weight residuals by token count. This also gives zero weight to length 0, which pads short patterns.
    weights = np.arange(capacity + 1) / capacity
    fitted_counts = fit_pattern_counts(
        patterns, remaining, weights, tolerance=max(0.01, 1e-4 * np.median(remaining))
    )

    plan = Counter()
    active_indices = np.flatnonzero(fitted_counts)
    for target_counts in (
        np.floor(fitted_counts),
        np.rint(fitted_counts) - np.floor(fitted_counts),
    ):
        for index in active_indices:
            lengths = np.repeat(patterns.items[index], patterns.times[index])
            pattern = tuple(sorted(lengths[lengths > 0].tolist(), reverse=True))
            repeats = int(
                min(
                    target_counts[index],
                    *(
                        remaining[length] // per_sequence
                        for length, per_sequence in Counter(pattern).items()
                    )
                )
            )
            np.subtract.at(remaining, list(pattern), repeats)
            plan[pattern] += repeats
    residual = {length: int(count) for length, count in enumerate(remaining) if count}
    return plan + min(
        best_fit_decreasing(residual, capacity),
        least_slack(residual, capacity),
        key=Counter.total,
    )


def enumerate_full_patterns(capacity: int) -> Patterns:
    """Enumerate the exact-fit patterns of up to three pieces, or of one repeated length plus at most one other piece.

    The second kind lets the fit handle a short length that is too frequent to be covered by pairs and triples.
    """
    lengths, multiplicities = [], []
    for longest in range(capacity, (capacity - 1) // 3, -1):
        free_space = capacity - longest
        middle = np.arange(min(longest, free_space), (free_space - 1) // 2, -1)
        lengths.append(
            np.column_stack(np.broadcast_arrays(longest, middle, free_space - middle))
        )
        multiplicities.append(np.ones_like(lengths[-1]))
    for short_length in range(1, capacity // 3 + 1):
        repeats = np.arange(3, capacity // short_length + 1)
        lengths.append(
            np.column_stack(
                np.broadcast_arrays(short_length, capacity - repeats * short_length, 0)
            )
        )
        multiplicities.append(np.column_stack(np.broadcast_arrays(repeats, 1, 1)))
    return Patterns(np.concatenate(lengths), np.concatenate(multiplicities))


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pattern, num_sequences - num_filled))
            count -= num_filled * per_sequence
    plan = Counter()
    for _, pattern, num_sequences in groups:
        if pattern:
            plan[pattern] += num_sequences
    return plan


def least_slack(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Greedily pack the longest remaining piece with those that minimize slack, reusing each pattern while possible."""
    remaining, plan = +Counter(dict(sorted(histogram.items(), reverse=True))), Counter()
    while remaining:
        longest = max(remaining)
        pattern = (
            longest,
            *_solve_subset_sum(
                {**remaining, longest: remaining[longest] - 1}, capacity - longest
            ),
        )
        length_counts = Counter(pattern)
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in length_counts.items()
        )
        remaining -= {
            length: per_sequence * repeats
            for length, per_sequence in length_counts.items()
        }
        plan[pattern] += repeats
    return plan


def _solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest total up to ``max_sum``, preferring long ones as short ones fit anywhere.

    ``length_counts`` must be ordered longest first. Bit n of ``reachable`` is set if a subset tried so far sums to n.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & sum_mask
        if reachable >> max_sum:
            break
    remaining_sum = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> remaining_sum) & 1:
            selected.append(length)
            remaining_sum -= length
    return selected[::-1]
