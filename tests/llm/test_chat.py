"""Tests for chat formatting. All conversations are synthetic."""

import re
from collections import Counter
from functools import wraps

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.llm import Turn, format_conversations
from flockwise.llm.chat import PROBE_END, PROBE_START, locate_turns
from flockwise.llm.chat_template import escape, parse_conversation, render, unescape
from flockwise.runtime import create_local_df
from tests.support import session_settings

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "Assistant",
    ":",
    " ",
    "</turn>",
    "<",
    "/turn>",
    "\n",
    "é",
    PROBE_START + PROBE_END,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.builds(
    Turn, st.one_of(st.sampled_from(["user", "assistant", "system"]), TEXTS), TEXTS
)
CONVERSATION = [
    Turn("user", "Hi"),
    Turn("assistant", "<think>greet</think>Hi"),
    Turn("user", "Bye"),
    Turn("assistant", ""),
]


def extract_span_texts(rendering):
    return [
        (
            None
            if span.text_start is None
            else rendering.formatted[span.text_start : span.text_end]
        )
        for span in rendering.spans
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TURNS, max_size=5))
def test_conversation_round_trips_and_spans_cover_output(turns):
    escaped = [Turn(role, escape(text)) for role, text in turns]
    rendering = locate_turns(render, escaped)
    assert (
        parse_conversation(rendering.formatted) == turns
        and not rendering.rewrites_history
    )
    assert (
        rendering.formatted.count("</turn>")
        == rendering.formatted.count("###")
        == len(turns)
    )
    segments = [rendering.formatted[span.start : span.end] for span in rendering.spans]
    assert segments == [render([turn]) for turn in escaped]
    assert list(map(unescape, extract_span_texts(rendering))) == [
        turn.text for turn in turns
    ]


def test_locates_turns_in_custom_template_with_preamble_numbering_and_trimming():
    def render_numbered(turns):
        return "Hi\n" + "".join(
            f"[{i} {role}] {text.strip()} Hi;" for i, (role, text) in enumerate(turns)
        )

    rendering = locate_turns(
        render_numbered, [Turn("Hi", " Hi "), Turn("user", "user")]
    )
    assert [tuple(vars(span).values()) for span in rendering.spans] == [
        (0, 16, 10, 12),
        (16, 33, 25, 29),
    ]


def test_detects_rewrite_and_locates_turns_when_template_strips_earlier_reasoning():
    def render_without_past_reasoning(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return render([*history, *turns[-1:]])

    rendering = locate_turns(render_without_past_reasoning, CONVERSATION)
    assert rendering.rewrites_history and extract_span_texts(rendering) == [
        "Hi",
        "Hi",
        "Bye",
        "",
    ]
    assert not locate_turns(
        render_without_past_reasoning, CONVERSATION[:2]
    ).rewrites_history


def test_turns_omitted_by_template_have_no_text_span():
    rendering = locate_turns(lambda turns: render(turns[-2:]), CONVERSATION)
    assert rendering.rewrites_history and extract_span_texts(rendering) == [
        None,
        None,
        "Bye",
        "",
    ]


def test_edge_case_rows_sort_deterministically_and_loss_mask_covers_only_assistant_text(
    spark,
):
    long_text = "word " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", long_text),
        (1, -1, None, None),
    ]
    rows += [(None, 0, "assistant", "##"), (None, 0, "assistant", "##")]
    df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS formatted"
    )
    rows_by_id = {
        row.conv_id: row for row in format_conversations(df, render, escape).collect()
    }
    assert parse_conversation(rows_by_id[1].formatted) == [
        ("", ""),
        ("assistant", long_text),
        ("user", "b"),
        ("user", "last"),
    ]
    for row, expected in (
        (rows_by_id[1], [long_text]),
        (rows_by_id[None], [r"#\#"] * 2),
    ):
        assert [
            row.formatted[span.text_start : span.text_end]
            for span in row.spans
            if span.in_loss
        ] == expected
    assert format_conversations(df.limit(0), render).collect() == []


def test_splits_large_conversation_into_bounded_parts_without_losing_turns(spark):
    turn_numbers = [*range(95), *[95] * 25]
    df = create_local_df(
        spark, [(7, turn, "user", str(turn)) for turn in turn_numbers], SCHEMA
    )
    parts = (
        format_conversations(df, render, escape, part_turns=10)
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [10] * 12
    assert [
        int(turn.text) for part in parts for turn in parse_conversation(part.formatted)
    ] == turn_numbers


def test_preamble_and_turn_numbers_do_not_restart_in_long_conversation(spark):
    def render_numbered(turns):
        return "Log\n" + "".join(f"[{i}] {text};" for i, (_, text) in enumerate(turns))

    turns = [Turn("user", f"text {i}") for i in range(520)]
    df = create_local_df(spark, [(7, i, *turn) for i, turn in enumerate(turns)], SCHEMA)
    parts = format_conversations(df, render_numbered).orderBy("part").collect()
    assert "".join(part.formatted for part in parts) == render_numbered(turns)
    assert [text for part in parts for text in extract_span_texts(part)] == [
        turn.text for turn in turns
    ]


def test_detects_history_rewrite_triggered_by_late_turn(spark):
    @wraps(render)
    def render_windowed(turns):
        return render(turns[-515:])

    df = create_local_df(
        spark, [(7, turn, "user", str(turn)) for turn in range(520)], SCHEMA
    )
    parts = format_conversations(df, render_windowed).orderBy("part").collect()
    assert all(part.rewrites_history for part in parts)
    assert [text for part in parts for text in extract_span_texts(part)] == [
        None
    ] * 5 + list(map(str, range(5, 520)))


@pytest.mark.parametrize(
    "turn", ["id * 1000", "id + 510", "id / 8", "timestamp_seconds(id * 3600)"]
)
def test_short_conversation_is_not_split_regardless_of_turn_numbering(spark, turn):
    df = spark.range(4).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'user' AS role", "string(9 - id) AS text"
    )
    [row] = format_conversations(df, render, escape).collect()
    assert (
        row.part,
        [message.text for message in parse_conversation(row.formatted)],
    ) == (0, ["9", "8", "7", "6"])


def test_skewed_conversation_with_null_id_and_turns_is_distributed_across_partitions(
    spark,
):
    df = spark.range(0, 4010, 1, 4).selectExpr(
        "if(id < 4000, NULL, id) AS conv_id",
        "int(NULL) AS turn",
        "'user' AS role",
        "string(id % 2) AS text",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_conversations(df, render, escape, part_turns=16)
        rows = formatted_df.selectExpr("*", "spark_partition_id() AS task").collect()
    skewed_rows = sorted(
        (row for row in rows if row.conv_id is None), key=lambda row: row.part
    )
    assert [(row.part, row.n_turns) for row in skewed_rows] == [
        (part, 16) for part in range(250)
    ]
    assert [
        turn.text for row in skewed_rows for turn in parse_conversation(row.formatted)
    ] == ["0"] * 2000 + ["1"] * 2000
    assert max(Counter(row.task for row in skewed_rows).values()) < 0.3 * len(
        skewed_rows
    )
    assert [(row.part, row.n_turns) for row in rows if row.conv_id is not None] == [
        (0, 1)
    ] * 10
