"""Count tokens under a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi recurrence stores only the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from almoner.llm.tasks import ship_package, to_utf8_bytes

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Sentinel token count for an unknown character that is fused with any unknown character directly before it.
_FUSED = 0

_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 16

_WORD_PATTERN = re.compile(f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+")


class UnigramCounter:
    """Counts the tokens in the highest-scoring unigram segmentation of normalized text.

    Scores are summed in double precision. Ties between paths to the same position go to the longer final piece. A
    character that is not itself a piece can be matched as unknown. With ``byte_fallback`` it counts as one token per
    UTF-8 byte; otherwise, consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._by_word = SPACE_MARK in scores and not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        self._word_counts = _TokenCountCache(self._best_path_length)

    def count(self, text: str) -> int:
        """Return the token count of ``text``, using cached per-word counts if no piece spans a word boundary."""
        if self._by_word:
            return sum(map(self._word_counts.__getitem__, _WORD_PATTERN.findall(text)))
        return self._best_path_length(text)

    def _best_path_length(self, text: str) -> int:
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        last_n_tokens = [1] * (len(text) + 1)
        for last_index, (length, score, n_tokens) in self._matches(text):
            end = last_index + 1
            start = end - length
            if (path_score := scores[start] + score) > scores[end]:
                scores[end], last_n_tokens[end] = path_score, n_tokens
                counts[end] = counts[start] + (
                    n_tokens or last_n_tokens[start] != _FUSED
                )
        return counts[-1]

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return ``(last_index, (length, score, n_tokens))`` matches, ordered by end position, then longest first."""
        if self._characters.issuperset(text):
            return self._pieces.iter(text)
        unknown_matches = (
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else _FUSED,
                ),
            )
            for position, character in enumerate(text)
            if character not in self._characters
        )
        return heapq.merge(self._pieces.iter(text), unknown_matches, key=itemgetter(0))


class _TokenCountCache(dict):
    """Cache of per-word token counts. It is cleared when full, which bounds memory without affecting results."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def with_token_counts(
    docs: DataFrame, model_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the unigram token count of each text, excluding BOS and EOS tokens. Requires no shuffle.

    ``model_path`` points to a SentencePiece model, which supplies the normalization, pieces and scores. Other model
    types, such as BPE, are also segmented as unigram vocabularies, so their counts may differ from the model's own
    tokenization.

    Null and empty texts count as 0, long texts are not truncated, and invalid UTF-8 is decoded as U+FFFD. All rows and
    other columns are preserved, including duplicate rows; an existing ``n_tokens`` column is overwritten. Empty input
    returns an empty DataFrame.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @arrow_udf("bigint")
    def unigram_count(texts: pa.Array) -> pa.Array:
        count_tokens = _build_token_counter(broadcast_model.value)
        return pa.array(
            [count_tokens(text.as_py().decode(errors="replace")) for text in texts],
            pa.int64(),
        )

    return docs.withColumn("n_tokens", unigram_count(to_utf8_bytes(text_column)))


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece that can match text, excluding control, unknown, unused and byte pieces."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }


@lru_cache(maxsize=1)
def _build_token_counter(serialized_model: bytes) -> Callable[[str], int]:
    model = SentencePieceProcessor(model_proto=serialized_model)
    counter = UnigramCounter(
        get_piece_scores(model),
        byte_fallback=model.is_byte(model.piece_to_id("<0x00>")),
    )
    return lambda text: counter.count(model.normalize(text))
