"""Ziv-Merhav cross parsing: split texts into the longest phrases that occur in a reference sample.

The phrase count times the logarithm of the sample length estimates a text's cross entropy under the sample's source
distribution. A suffix automaton of the sample finds each longest match with one table lookup per character.
"""

import sys
from bisect import bisect_left
from collections.abc import Sequence
from functools import cache
from unicodedata import east_asian_width

import numpy as np

_SPACE = ord(" ")

# Reserved symbols: end of text (also used as its code point) and a letter that is not in the sample.
_END, _UNSEEN = 0, 1

# Up to this alphabet size, a dense transition table is small and faster. A sparse table yields the same states.
_DENSE_SYMBOLS = 128

_LANE_LENGTH = 256

# Wide scripts below this code point, such as kana, have alphabets of ordinary size.
_FIRST_HAN = 0x3400


class TextBatch:
    """A batch of texts as one lowercase stream, with each run of non-letters after a letter collapsed to one space.

    The stream is reshaped into fixed-length lanes for vectorized parsing: ``folded[step, lane]`` is a code point.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = _build_lowercase_table().take(
            np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        )
        code_points[np.cumsum([len(text) + 1 for text in texts]) - 1] = _END
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= code_points[:-1] > _SPACE
        self.points = code_points[keep_mask]
        self.ends = np.flatnonzero(self.points == _END)
        self.lengths = np.diff(self.ends, prepend=-1) - 1
        self.folded = (
            np.pad(self.points, (0, -len(self.points) % _LANE_LENGTH))
            .reshape(-1, _LANE_LENGTH)
            .T.copy()
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the stream positions set in ``mask`` for each text, including its end-of-text marker."""
        return np.add.reduceat(mask, self.ends - self.lengths, dtype=np.int32)

    def wide_letters(self) -> np.ndarray:
        """Count the letters in each text that belong to large East Asian scripts, such as Han and Hangul."""
        return self.count(_build_wide_char_mask().take(self.points))


class CrossParser:
    """Counts the phrases in texts parsed against one sample. Each distinct letter in the sample gets its own symbol.

    A state is stored as its row offset in the flattened transition table. Each symbol has a dedicated phrase-start
    state. These come first in the table, so any state below ``width**2`` marks the start of a phrase.
    """

    def __init__(self, sample: str):
        code_points = TextBatch([sample]).points[:-1]
        alphabet = np.unique(code_points)
        self._width = width = len(alphabet) + 2
        self._symbol_of = np.full(
            alphabet.max(initial=0) + 2, _UNSEEN, np.min_scalar_type(width)
        )
        self._symbol_of[_END] = _END
        self._symbol_of[alphabet] = np.arange(2, width)
        self.sample_length = len(code_points)

        automaton = _build_suffix_automaton(self._symbol_of[code_points].tolist())
        rows = [
            automaton[automaton[0][symbol]] if symbol in automaton[0] else {}
            for symbol in range(width)
        ] + automaton
        indices = np.fromiter(
            (i * width + symbol for i, row in enumerate(rows) for symbol in row),
            np.int64,
        )
        targets = (
            np.fromiter((target for row in rows for target in row.values()), np.int64)
            + width
        ) * width
        if width <= _DENSE_SYMBOLS:
            self._table = np.tile(np.arange(width, dtype=np.int32) * width, len(rows))
            self._table[indices] = targets
        else:
            self._table = _SparseTable(indices, targets, width)

    def phrases(self, batch: TextBatch) -> np.ndarray:
        """Return the minimum number of sample substrings that form each text. An unseen letter counts as one phrase."""
        states = self._states(self._symbol_of.take(batch.folded, mode="clip"))
        return batch.count((states < self._width**2).T.ravel()[: len(batch.points)]) - 1

    def unseen_letters(self, batch: TextBatch) -> np.ndarray:
        """Count the letters in each text that are not in the sample. Each is parsed as its own phrase."""
        return batch.count((self._symbol_of == _UNSEEN).take(batch.points, mode="clip"))

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the automaton state after every symbol in the stream.

        The first pass runs each lane speculatively from the initial state. The second reruns it from the previous
        lane's final state, but only until the two passes converge, which takes a few phrases in natural text.
        """
        states = np.empty(symbols.shape, self._table.dtype)
        current = np.zeros(symbols.shape[1], self._table.dtype)
        for step, row in enumerate(symbols):
            current = states[step] = self._table.take(current + row)
        lanes = np.arange(1, symbols.shape[1])
        current = current[:-1]
        for step, row in enumerate(symbols):
            current = self._table.take(current + row[lanes])
            unconverged = current != states[step, lanes]
            lanes = lanes[unconverged]
            current = current[unconverged]
            states[step, lanes] = current
        self._follow_on(lanes, symbols, states)
        return states

    def _follow_on(
        self, changed_lanes: np.ndarray, symbols: np.ndarray, states: np.ndarray
    ) -> None:
        """Propagate changed final states one symbol at a time, since the passes may never converge on periodic text."""
        table = (
            memoryview(self._table)
            if isinstance(self._table, np.ndarray)
            else self._table
        )
        for changed_lane in changed_lanes:
            for lane in range(changed_lane + 1, symbols.shape[1]):
                state, old_final_state = int(states[-1, lane - 1]), int(
                    states[-1, lane]
                )
                states[:, lane] = [
                    state := table[state + symbol]
                    for symbol in symbols[:, lane].tolist()
                ]
                if state == old_final_state:
                    break


class _SparseTable:
    """A flattened transition table that stores only transitions within a phrase. Missing entries start a new phrase."""

    dtype = np.int64

    def __init__(self, indices: np.ndarray, targets: np.ndarray, width: int):
        order = indices.argsort()
        # Append a sentinel so that binary search results are always in bounds.
        self._cells = np.append(indices[order], np.iinfo(self.dtype).max)
        self._targets = np.append(targets[order], 0)
        self._width = width

    def take(self, indices: np.ndarray) -> np.ndarray:
        pos = self._cells.searchsorted(indices)
        return np.where(
            self._cells.take(pos) == indices,
            self._targets.take(pos),
            indices % self._width * self._width,
        )

    def __getitem__(self, index: int) -> int:
        pos = bisect_left(self._cells.data, index)
        return (
            self._targets.item(pos)
            if self._cells.item(pos) == index
            else index % self._width * self._width
        )


def _build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build a suffix automaton and return its transitions, indexed by state and symbol. The initial state is 0."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_links)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(suffix_links)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters), np.int32
    )


@cache
def _build_wide_char_mask() -> np.ndarray:
    """Build a boolean mask of the code points that are wide characters in large East Asian scripts."""
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        (cp >= _FIRST_HAN and east_asian_width(chr(cp)) == "W" for cp in code_points),
        bool,
    )
