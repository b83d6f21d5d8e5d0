"""Format conversations for training with any chat template, treating the template as a black box.

Each prefix of the conversation is rendered: the first turn, the first two, and so on. The text appended to the
previous output is the new turn's span. Rendering again with a sentinel in place of the turn's text locates the
text within that span. If an output does not start with the previous one, the template rewrites history, for example
by dropping earlier reasoning. The texts are then located by substituting sentinels into the full conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from flockwise.functions.columns import column
from flockwise.llm.batches import SLICE_BYTES
from flockwise.llm.steps import settled
from flockwise.operators.joins import salted_join
from flockwise.operators.ordering import with_row_numbers

# Unicode private-use characters, which no template treats specially.
PROBE_START, PROBE_END = "\ue000", "\ue001"
# Spark samples sort keys for range partitioning, so keep them small: a text prefix of this length, then the text's hash.
SORT_KEY_CHARS = 64
RESULT_SCHEMA = """
    part long, n_turns long, formatted string, rewrites_history boolean,
    spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean>>
"""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


RenderFn = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class TurnSpan:
    """Zero-based code point offsets of a turn (including its markers) and of its text in the output.

    The turn offsets are None if the template rewrites history. The text offsets are None if it omits the text.
    """

    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


@dataclass(frozen=True)
class RenderedConversation:
    """A formatted conversation, with one span per turn."""

    formatted: str
    spans: list[TurnSpan]
    rewrites_history: bool


def renders_turns_alone(render: RenderFn) -> RenderFn:
    """Mark a template function for which ``render(a + b)`` always equals ``render(a) + render(b)``.

    Only such templates can render a conversation in parts. The property cannot be verified by probing a black box.
    """
    render.renders_turns_alone = render
    return render


def locate_turns(render: RenderFn, turns: Sequence[Turn]) -> RenderedConversation:
    """Render a conversation and locate each turn in the output, treating the template as a black box."""
    formatted, sentinel = render(turns), PROBE_START + PROBE_END
    while sentinel in formatted:
        sentinel += PROBE_END * len(sentinel)

    def find_text_span(
        prefix_turns: Sequence[Turn], index: int, output: str
    ) -> tuple[int | None, int | None]:
        probe_output = render(
            [
                *prefix_turns[:index],
                Turn(prefix_turns[index].role, sentinel),
                *prefix_turns[index + 1 :],
            ]
        )
        before, found, after = probe_output.partition(sentinel)
        context_matches = (
            len(before) + len(after) <= len(output)
            and output.startswith(before)
            and output.endswith(after)
        )
        return (
            (len(before), len(output) - len(after))
            if found and context_matches
            else (None, None)
        )

    spans, previous_output = [], ""
    for index in range(len(turns)):
        prefix_turns = turns[: index + 1]
        output = render(prefix_turns)
        if not output.startswith(previous_output):
            return RenderedConversation(
                formatted,
                [
                    TurnSpan(None, None, *find_text_span(turns, i, formatted))
                    for i in range(len(turns))
                ],
                True,
            )
        spans.append(
            TurnSpan(
                len(previous_output),
                len(output),
                *find_text_span(prefix_turns, index, output),
            )
        )
        previous_output = output
    return RenderedConversation(formatted, spans, False)


def format_conversations(
    turns: DataFrame,
    render: RenderFn,
    escape: Callable[[str], str] = str,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 512,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format a DataFrame with one row per turn as ``(id_col, part, n_turns, formatted, rewrites_history, spans)``.

    ``escape`` is applied to every text before it is passed to ``render``. The loss mask consists of the text spans
    with ``in_loss`` set, which are those whose role is in ``loss_roles``.

    By default each conversation produces one row, with ``part`` 0. Any turn may depend on or rewrite an earlier one,
    so a single task compares all prefixes, which is quadratic in the number of turns. If ``render`` is marked with
    ``renders_turns_alone``, conversations are instead split every ``part_turns`` turns. The parts are distributed
    across tasks, which keeps the work linear, and concatenating them gives the full conversation.

    ``turn_col`` may be any orderable type, such as a timestamp, and nulls sort last. Null roles and texts become
    empty strings, and long texts are not truncated. Ties are broken by role, then by the first ``SORT_KEY_CHARS``
    characters of the text, then by a hash of the full text. Duplicate rows become duplicate turns, and rows with a
    null id form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    schema = StructType(
        [
            StructField(id_col, turns.schema[id_col].dataType),
            *StructType.fromDDL(RESULT_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def format_part(raw_turns: Sequence[Turn]) -> dict:
        rendered = locate_turns(
            render, [Turn(role, escape(text)) for role, text in raw_turns]
        )
        spans = [
            {
                "role": role,
                **vars(span),
                "in_loss": role in loss_roles and span.text_start is not None,
            }
            for (role, _), span in zip(raw_turns, rendered.spans)
        ]
        return {**vars(rendered), "spans": spans, "n_turns": len(raw_turns)}

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for (conversation_id, part), raw_turns in _iter_parts(batches):
            rows.append(
                {id_col: conversation_id, "part": part, **format_part(raw_turns)}
            )
            buffered_chars += len(rows[-1]["formatted"])
            if buffered_chars >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    normalized = turns.select(
        # Wrap the id in a struct to make joins on it null-safe.
        struct(column(id_col).alias("id")).alias("conversation"),
        column(turn_col).alias("turn"),
        coalesce(column(role_col), lit("")).alias("role"),
        coalesce(column(text_col), lit("")).alias("text"),
    )
    parts = _with_part_numbers(normalized, render, part_turns).select(
        "conversation.id", "part", "turn", "role", "text"
    )
    sorted_turns = parts.repartition("id", "part").sortWithinPartitions(
        "id", "part", *_turn_sort_keys()
    )
    return sorted_turns.drop("turn").mapInArrow(format_partition, schema)


def _turn_sort_keys() -> list[Column]:
    return [
        isnull("turn"),
        col("turn"),
        col("role"),
        substring("text", 1, SORT_KEY_CHARS),
        xxhash64("text"),
    ]


def _with_part_numbers(
    turns: DataFrame, render: RenderFn, part_turns: int
) -> DataFrame:
    """Add the ``part`` column. Only long conversations need row numbers, which are computed across many tasks."""
    first_part = lit(0).cast("long")
    # The marker refers to the marked function, so a wrapper that copies a template's attributes does not inherit it.
    if getattr(render, "renders_turns_alone", None) is not render:
        return turns.withColumn("part", first_part)
    long_ids = (
        turns.groupBy("conversation")
        .count()
        .where(col("count") > part_turns)
        .select("conversation")
    )
    if long_ids.isEmpty():
        return turns.withColumn("part", first_part)
    materialized_ids = settled(long_ids, "long-conversations")
    short_df, long_df = (
        salted_join(turns, materialized_ids, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    numbered = with_row_numbers(
        long_df.withColumn("order", struct(*_turn_sort_keys())),
        "conversation",
        ["order"],
        "number",
    )
    split_df = numbered.select(
        *turns.columns, expr(f"(number - 1) div {int(part_turns)}").alias("part")
    )
    return short_df.withColumn("part", first_part).unionByName(split_df)


def _iter_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, list[Turn]]]:
    """Group sorted rows into ``((id, part), turns)``, buffering only one part at a time."""
    column_names = ("id", "part", "role", "text")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in column_names))
    )
    for key, part_rows in groupby(rows, lambda row: row[:2]):
        yield key, [Turn(*row[2:]) for row in part_rows]
