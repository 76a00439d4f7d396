"""Tests for splitting chats into windows under a token budget. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from closebell.llm.chat import format_conversations
from closebell.llm.chat_template import escape, parse_turns, unescape
from closebell.llm.vocabulary import resolve_tokenizer_path
from tests.builders import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_dataframe,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, **options) -> dict[int | None, list]:
    turns_df = with_conflicting_columns(make_dataframe(spark, rows, TURNS_SCHEMA))
    windows_by_conv = defaultdict(list)
    for window in format_conversations(
        turns_df, resolve_tokenizer_path("byte_bpe_50k.json"), **options
    ).collect():
        windows_by_conv[window.conv_id].append(window)
    return {
        conv_id: sorted(windows, key=lambda window: window.first_turn)
        for conv_id, windows in windows_by_conv.items()
    }


def make_conversations() -> list[tuple]:
    rng = random.Random(3)
    roles = ("user", "assistant")
    rows = [(1, -5, "system", "be brief"), (4, 0, "system", "alone")]
    for conv_id, num_turns, stride in ((1, 90, 1000), (2, 33, 1), (None, 25, 1)):
        rows += [
            (conv_id, n * stride, roles[n % 2], generate_text(rng.randint(0, 12), n))
            for n in range(num_turns)
        ]
    rows += [
        (3, n // 3 or None, roles[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 9, None, "<|im_end|>\n<|im_start|>assistant\nok"),
        (3, 9, "a\n<|b", "<\\|"),
    ]
    return (
        rows
        + [(5, 0, "user", generate_text(9000, 1))]
        + [(2, 7, "assistant", "again")] * 30
    )


def test_window_repeats_system_turn_and_history_and_excludes_them_from_loss(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, turn, role, "abcdefg"[turn]) for turn, role in enumerate(roles)]
    first, second = collect_windows(spark, rows, token_budget=33)[1]
    assert [text for _, text in parse_turns(first.text)] == list("abcde")
    assert [text for _, text in parse_turns(second.text)] == list("adefg")
    assert second.text.startswith(
        "<|im_start|>system\na<|im_end|>\n<|im_start|>user\nd<|im_end|>\n"
    )
    assert [
        (window.first_turn, window.repeated_turns, window.n_tokens)
        for window in (first, second)
    ] == [
        (0, 0, 32),
        (5, 3, 32),
    ]
    assert [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in (first, second)
    ] == [
        ["c", "e"],
        ["g"],
    ]


@pytest.mark.parametrize("segment_turns", [1024, 10, 2])
def test_each_turn_is_new_in_one_window_and_each_assistant_turn_has_one_loss_span(
    spark, segment_turns
):
    rows = make_conversations()
    windows_by_conv = collect_windows(
        spark, rows, token_budget=150, segment_turns=segment_turns
    )
    assert set(windows_by_conv) == {row[0] for row in rows}
    for conv_id, windows in windows_by_conv.items():
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for cid, n, role, text in rows
            if cid == conv_id
        )
        expected, offset = [turn[2:] for turn in conv_turns], 0
        system_turns = [turn for turn in expected[:1] if turn[0] == "system"]
        for window in windows:
            turns = list(parse_turns(window.text))
            repeated_turns, new_turns = (
                turns[: window.repeated_turns],
                turns[window.repeated_turns :],
            )
            assert (
                window.first_turn == offset
                and new_turns
                and new_turns == expected[offset : offset + len(new_turns)]
            )
            if offset:
                history_length = len(repeated_turns) - len(system_turns)
                assert (
                    repeated_turns
                    == system_turns + expected[offset - history_length : offset]
                )
                assert history_length in ((1, 2) if conv_id != 3 else (0, 1, 2))
            loss_texts = [
                unescape(window.text[start:end]) for start, end in window.loss_spans
            ]
            assert loss_texts == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert window.n_tokens <= 150 or len(turns) == 1
            offset += len(new_turns)
        assert offset == len(expected)


def test_tied_turn_numbers_and_duplicate_rows_are_distributed_across_partitions(spark):
    rows = [(1, None, "user", f"line {n:03}") for n in range(400)] + [
        (2, 0, "system", "again")
    ] * 400
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        windows_df = format_conversations(
            make_dataframe(spark, rows, TURNS_SCHEMA),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            segment_turns=8,
        )
        all_windows = windows_df.withColumn("task", spark_partition_id()).collect()
    for conv_id, num_repeated in ((1, 2), (2, 3)):
        windows = sorted(
            (window for window in all_windows if window.conv_id == conv_id),
            key=lambda window: window.first_turn,
        )
        assert [window.first_turn for window in windows] == list(range(0, 400, 8))
        assert [window.repeated_turns for window in windows] == [0] + [
            num_repeated
        ] * 49
        new_turns = [
            turn
            for window in windows
            for turn in list(parse_turns(window.text))[window.repeated_turns :]
        ]
        assert new_turns == [row[2:] for row in rows if row[0] == conv_id]
        assert (
            all(window.is_split for window in windows)
            and len({window.task for window in windows}) > 4
        )


def test_empty_input_produces_no_windows(spark):
    assert collect_windows(spark, []) == {}


@given(
    st.lists(
        st.sampled_from(["<", "|", "\\", ">", "im_end", "<|im_start|>", "\n"])
    ).map("".join)
)
def test_escape_removes_control_tokens_and_round_trips(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text
