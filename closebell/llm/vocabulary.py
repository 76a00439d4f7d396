"""Load a BPE vocabulary from a ``tokenizers`` JSON file, separating pre-tokenization from merging.

Two families are supported: byte-level BPE that preserves whitespace, and lowercased BPE with end-of-word suffixes.
"""

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import compress

import regex
from tokenizers import Tokenizer

from closebell.llm.pre_tokens import PreTokenizer, PreTokens

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization patterns for both families, and the normalizers for the lowercased family.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# The vocabulary maps printable Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
SYMBOL_OF_BYTE = {byte: 0x100 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)}
BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in SYMBOL_OF_BYTE.items()}
SYMBOLS = "".join(chr(SYMBOL_OF_BYTE.get(byte, byte)) for byte in range(256))

# A safe split point: both families encode the text before a match independently of the text starting at it.
WORD_BREAK = re.compile(r"(?<=\S)[ \t\n\r]")
NON_LATIN = re.compile(r"[^\x00-\u024f]")

MAX_CACHE_ENTRIES = 2**19
MAX_CACHE_KEY_LENGTH = 64
# For shorter inputs, such as a repair window, array setup overhead outweighs the gain from vectorization.
MIN_VECTORIZED_CHARS = 4096

Sections = list[tuple[list[str], list[int]]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file on the submitting machine. Raise ``ValueError`` for an unsupported family."""
    tokenizer = Tokenizer.from_file(path)
    spec = json.loads(tokenizer.to_str())
    pre_tokenizer_spec = spec["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer_spec.get(
        "pretokenizers", [pre_tokenizer_spec]
    )
    family = (spec["normalizer"], split_steps, last_step.get("use_regex"))
    word_family = (
        {"type": "Sequence", "normalizers": WORD_NORMALIZERS},
        [WORD_SPLIT],
        False,
    )
    has_simple_special_tokens = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or re.search(r"\s", token["content"])
        or (token["normalized"] and spec["normalizer"])
        for token in spec["added_tokens"]
    )
    is_deterministic_bpe = (
        spec["model"]["type"] == "BPE" and not spec["model"]["dropout"]
    )
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    if not (
        family in ((None, [], True), word_family)
        and has_simple_special_tokens
        and is_deterministic_bpe
        and is_byte_level
    ):
        raise ValueError(
            f"{path} is neither byte-level BPE nor lower-cased BPE with word ends"
        )
    return tokenizer


def to_byte_symbols(text: str) -> str:
    """Map the UTF-8 bytes of ``text`` to the vocabulary's byte symbols."""
    return codecs.charmap_decode(text.encode(), "strict", SYMBOLS)[0]


def from_byte_symbols(symbols: str) -> bytes:
    return symbols.translate(BYTE_OF_SYMBOL).encode("latin-1")


class Splitter:
    """Split texts into the same pre-tokens as the tokenizer, but much faster.

    Python and the tokenizer may use different Unicode versions, so each character outside the Latin blocks
    is checked against both on first use. Texts with a character they disagree on fall back to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pattern = regex.compile(
            WORD_PATTERN if self._normalizer else BYTE_LEVEL_PATTERN
        )
        self._cutter = PreTokenizer(keeps_space=not self._normalizer)
        self._is_agreed = cache(self._try_character)
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def apply[R](
        self,
        texts: Sequence[str],
        together: Callable[[PreTokens], Iterable[R]],
        alone: Callable[[Sections], R],
    ) -> list[R]:
        """Return one result per text, calling ``together`` on the vectorizable batch and ``alone`` on each other text."""
        if sum(map(len, texts)) < MIN_VECTORIZED_CHARS:
            return [alone(self.sections(text)) for text in texts]
        batch_mask = [
            self._is_trusted(text) and not self._specials.search(text) for text in texts
        ]
        results = iter(
            together(
                self._cutter.cut(
                    [self._normal(text) for text in compress(texts, batch_mask)]
                )
            )
        )
        return [
            next(results) if is_batched else alone(self.sections(text))
            for text, is_batched in zip(texts, batch_mask, strict=True)
        ]

    def sections(self, text: str) -> Sections:
        """Split on special tokens and pair each section's pre-tokens with the following special token's id, if any."""
        parts = self._specials.split(text)
        trailing_ids = [
            [self.special_ids[special_token]] for special_token in parts[1::2]
        ]
        return list(zip(map(self._split, parts[::2]), [*trailing_ids, []], strict=True))

    def _is_trusted(self, text: str) -> bool:
        return text.isascii() or (
            all(map(self._is_agreed, set(NON_LATIN.findall(text))))
            and (not self._normalizer or unicodedata.is_normalized("NFC", text))
        )

    def _normal(self, text: str) -> str:
        return text.lower() if self._normalizer else text

    def _split(self, text: str) -> list[str]:
        return (
            self._split_in_python(text)
            if self._is_trusted(text)
            else self._split_in_tokenizer(text)
        )

    def _split_in_python(self, text: str) -> list[str]:
        return self._pattern.findall(self._normal(text), concurrent=False)

    def _split_in_tokenizer(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            from_byte_symbols(symbols).decode()
            for symbols, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _try_character(self, character: str) -> bool:
        probe_text = character.join(["a", "1", "!", " ", "", "  a"])
        is_assigned = unicodedata.category(character) != "Cn"
        return is_assigned and self._split_in_python(
            probe_text
        ) == self._split_in_tokenizer(probe_text)


class PreTokenCache(dict):
    """Memoize ``compute`` for short pre-tokens, clearing the cache when it is full."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, pre_token: str):
        value = self._compute(pre_token)
        if len(pre_token) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[pre_token] = value
        return value
