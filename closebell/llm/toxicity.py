"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

The weights of a text's matches are summed and normalized by text length. The score is the logistic
function of that weighted sum plus the lexicon's bias.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebell.llm.columns import (
    to_valid_text,
    unique_column_name,
    with_computed_columns,
)
from closebell.llm.folding import TextNormalizer

THRESHOLD = 0.5
# Text length, in words, at which a match's weight is halved. Matches in very short texts get nearly full weight.
HALVING_WORDS = 100

# Allowlist of benign phrases that contain an insulting term.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with non-negative weights. A trailing ``*`` is a wildcard that matches any suffix.

    Matches contained in one of the ``exceptions`` are ignored. ``bias`` is the log-odds of a text with
    no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0


class Matcher:
    """Matches all terms and exception phrases with one automaton, normalizing them like the input text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := self._folder.words(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return length-normalized match counts by term index, ignoring matches inside exception phrases."""
        words = self._folder.words(text)
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        exception_spans = sorted(
            (end - length, end) for end, (term_id, length) in matches if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        counts = Counter(
            term_id
            for end, (term_id, length) in matches
            if max_ends[bisect_right(starts, end - length)] < end
        )
        return {
            term_id: count / (1 + len(words) / HALVING_WORDS)
            for term_id, count in counts.items()
        }


def with_toxicity(
    documents: DataFrame, lexicon: Lexicon, output_col: str = "score"
) -> DataFrame:
    """Add the toxicity score of ``text``, from 0 to 1, as ``output_col``, without a shuffle.

    Null and empty texts are scored from the bias alone, and long texts are not truncated. All rows, including
    duplicates, and all other columns are preserved. If ``output_col`` already exists, it is replaced.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    exceptions = tuple(lexicon.exceptions)
    bias = lexicon.bias
    if min(weights, default=0) < 0:
        raise ValueError("a lexicon's weights must not be negative")

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = Matcher(terms, exceptions)

        def score_text(text: str) -> float:
            weighted_sum = sum(
                weights[term_id] * density
                for term_id, density in matcher.densities(text).items()
            )
            return (1 + math.tanh((bias + weighted_sum) / 2)) / 2

        for texts in batches:
            yield [[score_text(text) for text in texts.to_pylist()]]

    return with_computed_columns(
        documents, to_valid_text(), score_batches, f"`{output_col}` double"
    )


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        with_toxicity(documents, lexicon, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
