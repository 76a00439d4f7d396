"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closebell.llm import pieces
from closebell.llm.columns import to_valid_text, with_computed_columns
from closebell.llm.pre_tokens import PreTokens
from closebell.llm.vocabulary import (
    PreTokenCache,
    Sections,
    Splitter,
    load_tokenizer,
    to_byte_symbols,
    from_byte_symbols,
)

TokenCounter = Callable[[Sequence[str]], list[int]]


def with_token_count(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``text``, without a shuffle.

    ``tokenizer_path`` is either a ``tokenizers`` JSON file, where a special token in the text counts as one
    token, or a SentencePiece ``.model``, where it is treated as ordinary text. No special tokens are added.

    Null and empty texts have zero tokens, and long texts are not truncated. All rows, including duplicates,
    and all other columns are preserved. An existing ``n_tokens`` column is replaced.
    """
    create_counter = broadcast_counter(documents.sparkSession, tokenizer_path)

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        count_tokens = create_counter()
        for texts in batches:
            yield [count_tokens(texts.to_pylist())]

    return with_computed_columns(
        documents, to_valid_text("text"), count_batches, "n_tokens long"
    )


@cache
def whole_tokens(tokenizer_path: str) -> frozenset[str]:
    """Return the pre-tokens that encode to a single token.

    Vocabulary membership is not sufficient, because a higher-priority merge may produce a different
    segmentation. Each entry is therefore checked by tokenizing it.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    tokenize = tokenizer.model.tokenize
    word_suffix = tokenizer.model.end_of_word_suffix or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    pre_tokens = {
        from_byte_symbols(entry.removesuffix(word_suffix)).decode(errors="ignore")
        for entry in vocab
    }
    return frozenset(
        pre_token
        for pre_token in pre_tokens
        if len(tokenize(to_byte_symbols(pre_token))) == 1
    )


@cache
def whole_pieces(model_path: str) -> frozenset[str]:
    """Like ``whole_tokens``, for a SentencePiece model."""
    model = pieces.load_model(model_path)
    word_initial_pieces = (
        piece for piece in pieces.piece_strings(model) if piece.startswith(" ")
    )
    return frozenset(
        piece
        for piece in word_initial_pieces
        if pieces.merged_length(model, piece) == 1
    )


def broadcast_counter(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TokenCounter]:
    """Broadcast a tokenizer and its single-token set, and return a factory for per-task token counters."""
    if tokenizer_path.endswith(".model"):
        return _broadcast_piece_counter(spark, tokenizer_path)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (load_tokenizer(tokenizer_path), whole_tokens(tokenizer_path))
    )

    def create_counter() -> TokenCounter:
        tokenizer, single_tokens = tokenizer_broadcast.value
        splitter = Splitter(tokenizer)
        tokenize = tokenizer.model.tokenize
        count_cache = PreTokenCache(
            lambda pre_token: len(tokenize(to_byte_symbols(pre_token)))
        )

        def count_batch(batch: PreTokens) -> list[int]:
            counts = np.array(
                [
                    1 if pre_token in single_tokens else count_cache[pre_token]
                    for pre_token in batch.distinct
                ],
                np.int64,
            )
            return np.diff(
                np.r_[0, np.cumsum(counts[batch.places])][batch.borders]
            ).tolist()

        def count_document(sections: Sections) -> int:
            return sum(
                _count_tokens(ordinary, single_tokens, count_cache) + len(special)
                for ordinary, special in sections
            )

        return partial(splitter.apply, together=count_batch, alone=count_document)

    return create_counter


def _broadcast_piece_counter(
    spark: SparkSession, model_path: str
) -> Callable[[], TokenCounter]:
    model_broadcast = spark.sparkContext.broadcast(
        (pieces.load_model(model_path), whole_pieces(model_path))
    )

    def create_counter() -> TokenCounter:
        model, single_tokens = model_broadcast.value
        count_cache = PreTokenCache(partial(pieces.merged_length, model))
        return lambda texts: [
            _count_tokens(pieces.pre_tokenize(text), single_tokens, count_cache)
            for text in texts
        ]

    return create_counter


def _count_tokens(
    pre_tokens: list[str], single_tokens: frozenset[str], count_cache: PreTokenCache
) -> int:
    remaining = list(filterfalse(single_tokens.__contains__, pre_tokens))
    return (
        len(pre_tokens) - len(remaining) + sum(map(count_cache.__getitem__, remaining))
    )
