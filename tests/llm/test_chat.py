"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from tests.support.comparison import assert_same_rows
from tillflow.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnFormat,
    format_conversations,
    parse_turns,
)
from tillflow.llm.jobs import chat_round_trip


@pytest.fixture
def turns(table):
    return lambda rows: table(
        rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        yield conv_id, len(messages), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_adds_turn_markers_and_applies_loss_only_to_assistant_text(turns):
    rows = [
        (1, 2, "assistant", "A & </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST] hi"),
    ]
    (part,) = format_conversations(turns(rows)).collect()
    assert part.text == "<<SYS>>Be brief.<</SYS>>[INST]&7; hi[/INST]<s>A &0; &1;</s>"
    assert [segment.text for segment in part.segments if segment.loss] == ["A &0; &1;"]


@pytest.mark.parametrize(
    ("part_turns", "group_limit"), [(1, 2), (1, 4096), (3, 4096), (256, 4096)]
)
def test_validates_turn_order_across_parts(turns, part_turns, group_limit):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    cases = {
        "suauaua": ("complete", None),
        "ua": ("complete", None),
        "uauau": ("unfinished", None),
        "s": ("unfinished", None),
        "aua": ("invalid", 0),
        "uauuaaua": ("invalid", 3),
        "uasua": ("invalid", 2),
        "uauat": ("invalid", 4),
        "u-a": ("invalid", 1),
    }
    rows = [
        (conv_id, turn, roles[r], "x")
        for conv_id, order in enumerate(cases)
        for turn, r in enumerate(order)
    ]
    formatted = format_conversations(
        turns(rows), part_turns=part_turns, group_limit=group_limit
    )
    actual = formatted.select("conv_id", "status", "invalid_turn")
    assert_same_rows(
        actual.distinct(),
        [(conv_id, *expected) for conv_id, expected in enumerate(cases.values())],
    )


def test_round_trip_preserves_adversarial_and_edge_case_rows(turns):
    rng = random.Random(8)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"<>[]/&;01s\n\\$🙂",
        "&0;",
        "&1;",
        "INST",
        "SYS",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[SAYS]</s>", "", None]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -300, *range(9), 700]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(800)),
        ]
    ]
    rows += [*rows[:30], (50, 0, "assistant", "long </s> " * 200_000)]
    rows += [(51, turn, roles[turn % 2], str(turn)) for turn in range(2000)]
    assert_same_rows(
        chat_round_trip(turns(rows)).drop("formatted_chars", "status"),
        list(expected_digests(rows)),
    )


def test_splits_duplicate_and_null_turn_numbers_into_ordered_sections(turns):
    rng = random.Random(3)
    rows = [
        (
            None,
            rng.choice([0, 1, None]),
            "user",
            rng.choice(["same", str(rng.random())]),
        )
        for _ in range(30_000)
    ]
    formatted = format_conversations(
        turns([*rows, (1, 0, "user", "alone")]), group_limit=500
    )
    sections = formatted.select(
        "conv_id", "part", "section", "parts", parse_turns("text").alias("read")
    ).collect()
    hot_key_sections = sorted(row[1:] for row in sections if row.conv_id is None)
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[3]))
    assert [turn for *_, parsed_turns in hot_key_sections for turn in parsed_turns] == [
        row[2:] for row in sorted_rows
    ]
    assert max(len(row.read) for row in sections) == 500
    assert {(row.conv_id, row.parts) for row in sections} == {
        (None, len(hot_key_sections)),
        (1, 1),
    }


def test_round_trip_concatenates_sections_in_order(turns):
    rows = [(1, turn % 3, "assistant", str(-turn)) for turn in range(9000)]
    assert_same_rows(
        chat_round_trip(turns(rows)).drop("formatted_chars", "status"),
        list(expected_digests(rows)),
    )


def test_custom_template_defines_roles_and_loss_mask(turns):
    template = ChatTemplate(
        turns={
            "ask": TurnFormat("<|ask|>", "<|end|>"),
            "say": TurnFormat("<|say|>", "<|end|>", loss=("text", "closing")),
        },
        transitions={"start": {"ask": "open"}, "open": {"say": "open"}},
        final_states=("open",),
    )
    rows = [(1, 0, "ask", "<|end|>"), (1, 1, "say", "a"), (1, 2, "say", "b")]
    formatted = format_conversations(turns(rows), template)
    (part,) = formatted.withColumn("read", parse_turns("text", template)).collect()
    assert part.status == "complete" and part.read == [
        ("ask", "<|end|>"),
        ("say", "a"),
        ("say", "b"),
    ]
    assert (
        "".join(segment.text for segment in part.segments if segment.loss)
        == "a<|end|>b<|end|>"
    )


@pytest.mark.parametrize(
    "turn",
    [
        TurnFormat("###", "</s>"),
        TurnFormat("<a&b>", "</s>"),
        TurnFormat("", "</s>"),
        TurnFormat("[ROLE]", "</s>"),
    ],
)
def test_rejects_spoofable_markers(turn):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, turns={"user": turn})


def test_empty_input_returns_no_rows(turns):
    assert chat_round_trip(turns([])).collect() == []


def test_round_trip_preserves_sample_data(turns, sample_rows):
    rows = [tuple(row.values()) for row in sample_rows("conversations")]
    assert_same_rows(
        chat_round_trip(turns(rows)).drop("formatted_chars", "status"),
        list(expected_digests(rows)),
    )
