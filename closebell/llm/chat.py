"""Format conversations as training windows within a token budget, with a loss mask on assistant text."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from closebell.llm.chat_template import TURN_END, TURN_START, escape, role_line
from closebell.llm.columns import SPANS_TYPE, limit_arrow_batch_bytes, to_valid_text
from closebell.llm.token_counts import TokenCounter, broadcast_counter
from closebell.operators.components import salted_left_join
from closebell.operators.ranking import with_rank
from closebell.workspace import measured

TOKEN_BUDGET = 2048
HISTORY_TURNS = 2
SEGMENT_TURNS = 1024
# Per-turn overhead: the start and end markers (special tokens in a chat model) and the trailing newline.
MARKUP_TOKENS = 3
WINDOWS_PER_BATCH = 256

STEP_KEY = ["conversation", "step"]
TURN_ORDER = [*STEP_KEY, "role", "text"]
WINDOW_FIELDS = f"first_turn long, repeated_turns int, text string, loss_spans {SPANS_TYPE}, n_tokens long"


class Turn(NamedTuple):
    role: str
    escaped: str
    tokens: int


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    token_budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows of whole turns.

    Every turn is new in exactly one window. ``first_turn`` is the zero-based position of a window's first new
    turn in its conversation. The new turns follow ``repeated_turns`` turns of context: the opening turn if it
    is a system turn, and up to ``history_turns`` preceding turns using at most half of the remaining budget.
    ``loss_spans`` are the code point ranges of new assistant text in ``text``, so a repeated answer is not
    trained on twice. Turns are never truncated: if one does not fit, its window's ``n_tokens`` exceeds the budget.

    A conversation with more than ``segment_turns`` turns is split into segments of that size and flagged
    ``is_split``, regardless of turn numbering or duplicates. Segments are formatted in parallel, and each starts
    a new window. The windows of an unsplit conversation are contiguous and ordered within one partition.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_bytes(turns.sparkSession)
    create_counter = broadcast_counter(turns.sparkSession, tokenizer_path)
    # Wrap the join keys in structs to make the joins null-safe.
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"),
        struct(col("turn").isNull().alias("last"), "turn").alias("step"),
        to_valid_text("role").alias("role"),
        to_valid_text("text").alias("text"),
    )
    schema = StructType(
        [
            keyed_turns.select("conversation.conv_id").schema[0],
            *StructType.fromDDL(WINDOW_FIELDS),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = groupby(
            _with_turns(batches, create_counter()), itemgetter("conv_id", "segment")
        )
        windows = (
            {"conv_id": conv_id, **window}
            for (conv_id, start), segment in segments
            for window in _segment_windows(
                segment, start, start + segment_turns, token_budget, history_turns
            )
        )
        for window_batch in batched(windows, WINDOWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(window_batch), arrow_schema)

    def build_windows(segmented_df: DataFrame, is_split: bool) -> DataFrame:
        return (
            segmented_df.repartition("conversation", "segment")
            .sortWithinPartitions("segment", *TURN_ORDER)
            .select(
                "conversation.conv_id", "segment", "place", "copies", "role", "text"
            )
            .mapInArrow(format_segments, schema)
            .withColumn("is_split", lit(is_split))
        )

    long_conversations = measured(
        keyed_turns.groupBy("conversation")
        .count()
        .where(col("count") > segment_turns)
        .drop("count")
    )
    unsplit_turns = keyed_turns.join(long_conversations, "conversation", "left_anti")
    single_segment_df = unsplit_turns.withColumns(
        {"segment": lit(0), "place": lit(0), "copies": lit(1)}
    )
    return build_windows(single_segment_df, False).union(
        build_windows(
            _split_into_segments(
                keyed_turns, long_conversations, history_turns, segment_turns
            ),
            True,
        )
    )


def _split_into_segments(
    turns: DataFrame,
    long_conversations: DataFrame,
    history_turns: int,
    segment_turns: int,
) -> DataFrame:
    """Return the turns of ``long_conversations``, replicated for each ``segment`` that needs them.

    Positions are derived from turn numbers to avoid sorting text. Only when a turn number has more rows than
    fit in a segment are they also ordered by text, with duplicates aggregated into a ``copies`` count.
    """
    step_counts = measured(
        turns.join(long_conversations, "conversation", "left_semi")
        .groupBy(*STEP_KEY)
        .count()
    )
    skewed_steps = measured(
        step_counts.where(col("count") > segment_turns).select(*STEP_KEY)
    )
    skewed_counts = (
        turns.join(skewed_steps, STEP_KEY, "left_semi").groupBy(*TURN_ORDER).count()
    )
    turn_groups = step_counts.where(col("count") <= segment_turns).unionByName(
        skewed_counts, allowMissingColumns=True
    )
    assignments = measured(_assign_segments(turn_groups, history_turns, segment_turns))
    unskewed_turns = turns.join(skewed_steps, STEP_KEY, "left_anti").join(
        assignments.where(col("role").isNull()).select(
            *STEP_KEY, "segment", "place", lit(1).alias("copies")
        ),
        STEP_KEY,
    )
    return unskewed_turns.unionByName(
        assignments.where(col("role").isNotNull()).withColumnRenamed("count", "copies")
    )


def _assign_segments(
    turn_groups: DataFrame, history_turns: int, segment_turns: int
) -> DataFrame:
    """Add each group's start position as ``place``, and emit one row per ``segment`` that needs the group.

    A segment is identified by its start position. It needs its own turns, their history and the opening turn.
    """

    def get_segment_start(position: Column) -> Column:
        return position - position % segment_turns

    ranked = with_rank(turn_groups, TURN_ORDER, weight="count")
    bounds = ranked.groupBy("conversation").agg(
        F.min("weight_before").alias("origin"), F.sum("count").alias("size")
    )
    position = col("weight_before") - col("origin")
    last_position = col("size") - 1
    needed_until = when(position == 0, last_position).otherwise(
        least(position + col("count") - 1 + history_turns, last_position)
    )
    segments = sequence(
        get_segment_start(position), get_segment_start(needed_until), lit(segment_turns)
    )
    return salted_left_join(
        ranked, bounds, ["conversation"], spread_by="position"
    ).select(
        *turn_groups.columns,
        position.alias("place"),
        explode(segments).alias("segment"),
    )


def _with_turns(
    batches: Iterator[pa.RecordBatch], count_tokens: TokenCounter
) -> Iterator[dict]:
    """Yield each row with a ``turn`` added, escaping text and counting tokens per batch."""
    for batch in batches:
        rows = batch.to_pylist()
        escaped = [escape(row["text"]) for row in rows]
        counts = count_tokens(
            [
                role_line(row["role"]) + text
                for row, text in zip(rows, escaped, strict=True)
            ]
        )
        for row, text, n_tokens in zip(rows, escaped, counts, strict=True):
            yield row | {"turn": Turn(row["role"], text, n_tokens + MARKUP_TOKENS)}


def _segment_windows(
    rows: Iterable[dict],
    segment_start: int,
    segment_end: int,
    budget: int,
    history_turns: int,
) -> Iterator[dict]:
    """Build the windows for positions ``[segment_start, segment_end)`` from the segment's rows in turn order."""
    system, history, new_turns, end = [], [], [], 0
    for row in rows:
        turn, start = row["turn"], max(row["place"], end)
        end = start + row["copies"]
        if start == 0 and turn.role == "system":
            system, start = [turn], 1
        history += [turn] * (
            min(end, segment_start) - max(start, segment_start - history_turns)
        )
        new_turns += [turn] * (min(end, segment_end) - max(start, segment_start))
    return _pack_windows(
        system,
        bool(system) and segment_start == 0,
        history,
        new_turns,
        segment_start,
        budget,
        history_turns,
    )


def _pack_windows(
    system: list[Turn],
    system_is_new: bool,
    history: list[Turn],
    new_turns: list[Turn],
    position: int,
    budget: int,
    history_turns: int,
) -> Iterator[dict]:
    """Greedily pack ``new_turns`` into windows within the budget, using prefix sums of token counts."""
    turns, start = history + new_turns, len(history)
    prefix_sums = list(accumulate((turn.tokens for turn in turns), initial=0))
    capacity = budget - sum(turn.tokens for turn in system)
    if system_is_new and not new_turns:
        yield _render_window(system, 0, position)
    while start < len(turns):
        earliest_start = bisect_left(
            prefix_sums,
            max(prefix_sums[start] - capacity // 2, prefix_sums[start + 1] - capacity),
        )
        history_start = min(max(start - history_turns, earliest_start), start)
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            start + 1,
        )
        window = system + turns[history_start:end]
        repeated_turns = 0 if system_is_new else len(system) + start - history_start
        yield _render_window(window, repeated_turns, position)
        start = end
        position = position + len(window) - repeated_turns
        system_is_new = False


def _render_window(turns: list[Turn], repeated_turns: int, first_turn: int) -> dict:
    parts, spans, length = [], [], 0
    for index, turn in enumerate(turns):
        header = TURN_START + role_line(turn.role)
        start = length + len(header)
        end = length + len(header) + len(turn.escaped)
        if turn.role == "assistant" and index >= repeated_turns:
            spans.append((start, end))
        parts += (header, turn.escaped, TURN_END)
        length = end + len(TURN_END)
    return {
        "first_turn": first_turn,
        "repeated_turns": repeated_turns,
        "text": "".join(parts),
        "loss_spans": spans,
        "n_tokens": sum(turn.tokens for turn in turns),
    }
