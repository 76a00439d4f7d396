"""Run SentencePiece tokenization as two separate steps: pre-tokenizing on spaces, then merging.

SentencePiece has no pre-tokenizer. However, if no piece contains a space after a non-space character, merges
never cross a word boundary, so a run of spaces and the following word can be treated as a pre-token.
"""

import re
from functools import cache

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")
# Covers whitespace, case, a ligature, and composed and decomposed accents, so every common normalizer changes it.
NORMALIZER_PROBE = " A  ﬁ\téé "


@cache
def load_model(path: str) -> SentencePieceProcessor:
    """Load a model file on the driver. Raises ``ValueError`` if it normalizes input or its pieces span words."""
    model = SentencePieceProcessor(model_file=path)
    only_adds_prefix_space = (
        model.normalize(NORMALIZER_PROBE).replace(SPACE_MARK, " ")
        == f" {NORMALIZER_PROBE}"
    )
    if not only_adds_prefix_space or any(
        " " in piece.lstrip(" ") for piece in piece_strings(model)
    ):
        raise ValueError(f"{path} normalizes its input or has pieces that span words")
    return model


def piece_strings(model: SentencePieceProcessor) -> list[str]:
    return [
        model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        for piece_id in range(len(model))
    ]


def pre_tokenize(text: str) -> list[str]:
    """Split ``text`` into pre-tokens. The first includes the prefix space that the model adds."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


def merged_length(model: SentencePieceProcessor, pre_token: str) -> int:
    """Count the pieces in a pre-token. The model restores the stripped prefix space unless its input is empty."""
    return len(model.encode(pre_token[1:])) or 1
