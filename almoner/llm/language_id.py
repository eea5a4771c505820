"""Language identification by cross-parsing: pick the language whose sample parses a text into the fewest phrases."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from almoner.llm.cross_parsing import CrossParser, TextBatch
from almoner.llm.tasks import ship_package, iter_text_slices, to_utf8_bytes

UNDETERMINED = "und"

# Together with sample_rows and excerpt_chars, this limits the size of the model that is collected and broadcast.
MAX_LANGUAGES = 256

# Random baseline that a language must beat: any sample parses random letters into phrases of nearly this length.
_CHANCE_PHRASE_LENGTH = 2

# A sample covers few of the possible Han or Hangul bigrams, so phrases are shorter for both random and real text.
_WIDE_CHANCE_PHRASE_LENGTH = 1.25


@dataclass(frozen=True)
class LanguageSamples:
    """A fitted model of ``(language, sample text)`` pairs, sorted by language. Executors build the automata from it."""

    samples: tuple[tuple[str, str], ...]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, *, sample_rows: int = 128, excerpt_chars: int = 512
    ) -> "LanguageSamples":
        """Fit a model on the ``text`` and ``lang`` columns, using at most ``sample_rows`` distinct texts per language.

        Only the middle ``excerpt_chars`` characters of each text are used, to avoid headers and footers. Sampling is by
        text hash, so it is independent of row order, ids, duplicates and partitioning. Rows with a null label or no
        letters in the excerpt are ignored.
        """
        start = (
            greatest(expr(f"(length(text) - {excerpt_chars}) div 2"), lit(0)).cast(
                "int"
            )
            + 1
        )
        excerpt = substring("text", start, excerpt_chars).alias("excerpt")
        hashed_df = labelled_df.select(
            col("lang").cast("string"), xxhash64("text").alias("draw"), excerpt
        )
        valid_df = hashed_df.where(isnotnull("lang") & col("excerpt").rlike(r"\p{L}"))
        sampled_df = valid_df.groupBy("lang", pmod("draw", lit(sample_rows))).agg(
            min_by(to_utf8_bytes("excerpt"), "draw")
        )
        excerpts: dict[str, list[str]] = {}
        for language, _, text in sorted(
            sampled_df.take(MAX_LANGUAGES * sample_rows + 1)
        ):
            excerpts.setdefault(language, []).append(text.decode(errors="replace"))
        if len(excerpts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        return cls(
            tuple((language, " ".join(texts)) for language, texts in excerpts.items())
        )

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        batch = TextBatch(texts)
        parsers = _build_parsers(self)
        if not parsers:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        # Phrase length grows with the log of the sample length, so scale to make different sample sizes comparable.
        scales = np.log([parser.sample_length + 2 for parser in parsers])
        phrase_counts = np.column_stack([parser.phrases(batch) for parser in parsers])
        unseen_counts = np.column_stack(
            [parser.unseen_letters(batch) for parser in parsers]
        )
        # Penalise unseen letters equally across samples; otherwise small samples score best on scripts they lack.
        costs = (
            (phrase_counts - unseen_counts) * scales + unseen_counts * scales.max()
        ) / scales.mean()
        wide_counts = batch.wide_letters()
        baseline_costs = (
            batch.lengths - wide_counts
        ) / _CHANCE_PHRASE_LENGTH + wide_counts / _WIDE_CHANCE_PHRASE_LENGTH
        all_costs = np.column_stack([costs, baseline_costs])
        scores = np.exp(-costs.min(axis=1) - np.logaddexp.reduce(-all_costs, axis=1))
        predictions = np.array([language for language, _ in self.samples], object)[
            costs.argmin(axis=1)
        ]
        return np.where(batch.lengths > 0, predictions, UNDETERMINED), np.where(
            batch.lengths > 0, scores, 0.0
        )


def with_language(
    docs: DataFrame, model: LanguageSamples, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns to ``docs``, based only on the full text. Requires no shuffle.

    ``score``, from 0 to 1, is the predicted language's softmax probability, computed from the normalised phrase counts
    of all languages and a random baseline. It is low for ambiguous text, random letters and scripts that no sample
    covers. Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the model is empty.

    All rows, including duplicates, and all other columns are preserved; an existing ``lang_pred`` or ``score`` is
    overwritten. Empty input returns an empty DataFrame.
    """
    prediction = _predict_language(docs, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageSamples,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows whose language score is at least ``min_score``, which must be positive."""
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    return docs.where(_predict_language(docs, model, text_column)["score"] >= min_score)


def _predict_language(
    docs: DataFrame, model: LanguageSamples, text_column: str
) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("language string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = []
        for text_slice in iter_text_slices(texts):
            languages, scores = broadcast_model.value.predict(
                [text.decode(errors="replace") for text in text_slice]
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(languages, pa.string()), scores], ["language", "score"]
                )
            )
        return pa.concat_arrays(chunks)

    return predict_batch(to_utf8_bytes(text_column))


@lru_cache(maxsize=1)
def _build_parsers(model: LanguageSamples) -> list[CrossParser]:
    return [CrossParser(sample) for _, sample in model.samples]
