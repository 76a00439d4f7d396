"""Tests for token counting, encoding and decoding, checked against the reference tokenizer."""

import json
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from closebell.llm.bpe import encode_documents, create_encoder, with_decoded_text
from closebell.llm.chunks import digest_of, encode_with_reuse, split_chunks
from closebell.llm.pre_tokens import CONTRACTIONS, PreTokenizer
from closebell.llm.token_counts import whole_tokens, with_token_count
from closebell.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    WORD_PATTERN,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    collect_multiset,
    make_documents,
    generate_text,
    make_dataframe,
)

both_vocabularies = pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json"]
)

# Synthetic fragments that trigger tokenization edge cases at chunk boundaries.
FRAGMENTS = [" ", "  ", "\n", "'", "s", "'ll", "the", "ing", "Σ", "e", "\u0301"]
FRAGMENTS += ["1", "!", "<|endoftext|>", "\u00a0", "語"]
tricky_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=120
).map("".join)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        load_tokenizer(resolve_tokenizer_path(name))
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def unpack_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, np.int32).tolist()


@both_vocabularies
def test_counts_match_reference_tokenizer(spark, name):
    rows = make_edge_case_rows(["x" * 20_000])
    counts_df = with_token_count(
        make_documents(spark, rows), resolve_tokenizer_path(name)
    )
    expected = Counter(
        (doc_id, len(reference_token_ids(name, text)), "extra") for doc_id, text in rows
    )
    assert collect_multiset(counts_df, "doc_id", "n_tokens", "computed") == expected


def test_counts_match_sentencepiece_model(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(2)
    fragments = [*FRAGMENTS, "\u2581", " " * 20, "<s>", "<0x41>", "\t", "\0"]
    rows = make_edge_case_rows(
        ["".join(rng.choices(fragments, k=n % 40)) for n in range(2000)]
    )
    model = SentencePieceProcessor(model_file=path)
    counts_df = with_token_count(make_documents(spark, rows), path)
    expected = Counter((doc_id, len(model.encode(text or ""))) for doc_id, text in rows)
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == expected


def test_whole_tokens_excludes_entries_unreachable_by_merges(tmp_path):
    spec = json.loads(
        load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    entries = ["a", "b", "c", "ab", "bc", "abc"]
    spec["model"] |= {
        "vocab": dict(zip(entries, range(6))),
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(spec | {"added_tokens": []}))
    assert whole_tokens(str(tmp_path / "tiny.json")) == set(entries) - {"abc"}


def test_rejects_unsupported_tokenizer_type(tmp_path):
    spec = json.loads(
        load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(str(tmp_path / "other.json"))


@both_vocabularies
def test_fast_path_characters_match_reference_tokenizer(name):
    encode = create_encoder(load_tokenizer(resolve_tokenizer_path(name)))
    code_points = [
        *range(0x250),
        *range(0x250, 0xD800, 37),
        *range(0xE000, 0x33000, 101),
    ]
    texts = [
        chr(code_point).join(["x", "9", "?", " ", "", "'", "\n"])
        for code_point in code_points
    ]
    for text, batch_encoded in zip(texts, encode(texts), strict=True):
        assert (
            unpack_token_ids(encode([text])[0])
            == unpack_token_ids(batch_encoded)
            == reference_token_ids(name, text)
        ), ascii(text)


@pytest.mark.parametrize(
    ("pattern", "keeps_space"), [(BYTE_LEVEL_PATTERN, True), (WORD_PATTERN, False)]
)
@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_batch_pre_tokenization_matches_per_text_regex(pattern, keeps_space, count):
    rng = random.Random(3)
    fragments = [*FRAGMENTS, *CONTRACTIONS, *"'" * 4, *"rl\t\0\x1c\x85½😀"]
    texts = ["".join(rng.choices(fragments, k=n % 13)) for n in range(count)]
    pre_tokens = PreTokenizer(keeps_space).cut(texts)
    actual = [
        [pre_tokens.distinct[index] for index in pre_tokens.places[start:end]]
        for start, end in pairwise(pre_tokens.borders)
    ]
    assert actual == [regex.findall(pattern, text) for text in texts]


@both_vocabularies
@settings(max_examples=300, deadline=None)
@given(text=tricky_texts, chunk_bytes=st.integers(2, 40), spacing=st.integers(1, 3))
def test_chunked_encoding_matches_full_text_encoding(name, text, chunk_bytes, spacing):
    encode = create_encoder(load_tokenizer(resolve_tokenizer_path(name)))
    chunks = split_chunks(text.encode(), chunk_bytes)
    cache = {
        digest_of(chunk): encode([chunk.decode()])[0] for chunk in chunks[::spacing]
    }
    assert unpack_token_ids(
        encode_with_reuse([chunks], cache, encode)[0]
    ) == reference_token_ids(name, text)


def test_cached_chunks_are_not_reencoded():
    encode = create_encoder(load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json")))
    encoder_inputs = []
    passage = generate_text(5000, 1)
    cache = {
        digest_of(chunk): encode([chunk.decode()])[0]
        for chunk in split_chunks(passage.encode(), 1024)
    }
    shifted_chunks = split_chunks(f"a new opening {passage}".encode(), 1024)
    encode_with_reuse(
        [shifted_chunks],
        cache,
        lambda texts: encoder_inputs.extend(texts) or encode(texts),
    )
    assert sum(map(len, encoder_inputs)) < len(passage) / 5


@both_vocabularies
def test_encoding_and_decoding_match_reference_tokenizer(spark, name):
    passage = (
        generate_text(400, 400) + "".join(filter(None, EDGE_CASE_TEXTS)) + "語" * 500
    )
    path = resolve_tokenizer_path(name)
    rows = make_edge_case_rows(
        [
            *(
                f"{generate_text(n, n)}{passage}{generate_text(n, -n)}"
                for n in range(20)
            ),
            *[passage] * 20,
        ]
    )
    result_df = encode_documents(
        make_documents(spark, rows), path, chunk_bytes=64, decode=True
    )
    actual = collect_multiset(
        result_df, "doc_id", "token_ids", "decoded", "shared_chunks"
    )
    encodings = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]
    expected = [
        (doc_id, tuple(ids), load_tokenizer(path).decode(ids, False))
        for doc_id, ids in encodings
    ]
    assert Counter(row[:3] for row in actual.elements()) == Counter(expected)
    assert sum(row[3] > 10 for row in actual) == 40


@both_vocabularies
def test_decoding_skips_invalid_ids_and_replaces_malformed_characters(spark, name):
    path = resolve_tokenizer_path(name)
    token_id_lists = [None, [], [158, 300], [5, None, -1, 10**6, 6]]
    decoded_df = with_decoded_text(
        make_dataframe(
            spark, enumerate(token_id_lists), "row int, token_ids array<int>"
        ),
        path,
    )
    expected = [
        load_tokenizer(path).decode(ids, False) for ids in ([], [], [158, 300], [5, 6])
    ]
    assert collect_multiset(decoded_df, "row", "decoded") == Counter(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    assert not with_token_count(make_documents(spark, []), path).collect()
    assert not with_decoded_text(
        encode_documents(make_documents(spark, []), path), path
    ).collect()
