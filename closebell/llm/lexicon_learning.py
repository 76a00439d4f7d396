"""Learn a toxicity lexicon from labelled documents in any language."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from closebell.llm.arrays import flatten_lists
from closebell.llm.columns import to_valid_text, with_computed_columns
from closebell.llm.folding import TextNormalizer
from closebell.llm.toxicity import EXCEPTIONS, Lexicon, Matcher
from closebell.workspace import materialize

MAX_EXAMPLES = 50_000
STEM_LENGTHS = range(3, 11)
# A stem must be followed by this many distinct letters in toxic text; otherwise it is just a truncated word.
MIN_STEM_SUFFIXES = 3
L1_PENALTY = 0.1
L2_PENALTY = 0.03
FIT_STEPS = 1000
# Sample weight for half-density copies of toxic examples: adding an equal amount of clean text leaves them toxic.
DILUTED_WEIGHT = 0.25
# Cap the bias so that a text with no matches is classified as clean regardless of class balance.
MAX_BIAS = -1.0


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn a lexicon of words and stems, given ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Duplicate texts count as one example. Training uses at most ``max_examples`` distinct labelled texts, sampled
    by hash. This bounds both the label broadcast and the rows of match counts collected to the driver to fit
    the weights. Every term associated with the toxic class is used as a feature.

    Labels with a null id, an invalid value or no matching document are ignored. A text with conflicting labels is
    toxic. Without toxic examples the lexicon is empty. Null texts count as empty, and other columns are ignored.
    """
    examples = materialize(
        _sample_examples(documents.select("doc_id", "text"), labels, max_examples)
    )
    toxic_prior = examples.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[0]
    terms = _candidate_terms(examples, toxic_prior)

    def match_terms(batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = Matcher(terms, exceptions)
        for texts in batches:
            densities = [matcher.densities(text) for text in texts.to_pylist()]
            yield [
                [list(row) for row in densities],
                [list(row.values()) for row in densities],
            ]

    features_df = with_computed_columns(
        examples,
        to_valid_text(),
        match_terms,
        "terms array<int>, densities array<double>",
    )
    training_table = features_df.drop("text").toArrow().sort_by("digest")
    *weights, bias = _fit_weights(training_table, len(terms)).tolist()
    term_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight > 0
    }
    return Lexicon(term_weights, exceptions, bias)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts as ``digest``, ``toxic`` and ``text``. Only the sampled texts are shuffled."""
    label = col("toxic").cast("int")
    digest = unhex(sha2(to_valid_text(), 256))
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label == 1).alias("toxic"))
    )
    labelled_df = documents.select("doc_id", digest.alias("digest")).join(
        valid_labels, "doc_id"
    )
    distinct_df = materialize(
        labelled_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    sample_key = pmod(xxhash64("digest"), lit(2**48)) / 2**48
    # Downsample first so that the global limit does not receive ``max_examples`` rows from every partition.
    sample_df = (
        distinct_df.filter(sample_key * distinct_df.count() < 2 * max_examples)
        .orderBy(sample_key, "digest")
        .limit(max_examples)
    )
    # A doc_id can appear in multiple rows, with the same or different text.
    sampled_documents = documents.join(broadcast(sample_df), "doc_id").filter(
        digest == col("digest")
    )
    return sampled_documents.drop("doc_id").dropDuplicates(["digest"])


def _candidate_terms(examples: DataFrame, toxic_prior: float) -> list[str]:
    """Return all words and stems associated with the toxic class, sorted alphabetically."""

    def extract_distinct_words(batches: Iterator[pa.Array]) -> Iterator[list]:
        normalizer = TextNormalizer()
        for texts in batches:
            yield [
                [
                    list(dict.fromkeys(normalizer.words(text)))
                    for text in texts.to_pylist()
                ]
            ]

    word_counts = (
        with_computed_columns(
            examples, to_valid_text(), extract_distinct_words, "words array<string>"
        )
        .select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("seen"))
    )
    stems = [
        when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    ]
    toxic_count = col("toxic")
    total_count = col("seen")
    next_letter_bit = when(
        toxic_count > 0,
        expr("shiftleft(1L, ascii(substr(word, length(term), 1)) % 61)"),
    )
    term_counts = (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum(toxic_count).alias("toxic"),
            F.sum(total_count).alias("seen"),
            bit_or(next_letter_bit).alias("endings"),
        )
        .filter(
            ~col("term").endswith("*") | (bit_count("endings") >= MIN_STEM_SUFFIXES)
        )
    )
    smoothed_toxic_rate = (toxic_count + toxic_prior) / (total_count + 1)
    candidates = term_counts.filter(
        (toxic_count > 1) & (smoothed_toxic_rate > (1 + toxic_prior) / 2)
    )
    return sorted(row.term for row in candidates.select("term").collect())


def _fit_weights(examples: pa.Table, n_terms: int) -> np.ndarray:
    """Fit an elastic-net logistic regression and return ``n_terms`` non-negative weights followed by the bias.

    Regularization gives little or no weight to words that merely co-occur with real insults, for example in
    copies of one document. The optimizer is accelerated projected gradient descent.
    """
    is_toxic, (rows, terms) = examples["toxic"].to_numpy(), flatten_lists(
        examples["terms"]
    )
    densities = flatten_lists(examples["densities"])[1]
    in_toxic_row = is_toxic[rows]
    # Build a sparse feature matrix from the examples, their half-density copies and a constant bias feature.
    rows = np.r_[rows, rows[in_toxic_row] + len(is_toxic), np.arange(2 * len(is_toxic))]
    terms = np.r_[terms, terms[in_toxic_row], np.full(2 * len(is_toxic), n_terms)]
    densities = np.r_[
        densities, densities[in_toxic_row] / 2, np.ones(2 * len(is_toxic))
    ]
    labels = np.r_[is_toxic, is_toxic]
    sample_weights = np.r_[np.ones(len(is_toxic)), is_toxic * DILUTED_WEIGHT]
    is_term = np.arange(n_terms + 1) < n_terms
    lower_bounds = np.where(is_term, 0, -np.inf)
    upper_bounds = np.where(is_term, np.inf, MAX_BIAS)
    curvature = (
        np.bincount(terms, densities * np.bincount(rows, densities)[rows], n_terms + 1)
        / 4
        + L2_PENALTY
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(FIT_STEPS):
        errors = sample_weights * (
            (1 + np.tanh(np.bincount(rows, densities * lookahead[terms]) / 2)) / 2
            - labels
        )
        gradient = np.bincount(
            terms, densities * errors[rows], n_terms + 1
        ) + is_term * (L1_PENALTY + L2_PENALTY * lookahead)
        previous_weights = weights
        weights = (lookahead - gradient / curvature).clip(lower_bounds, upper_bounds)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
