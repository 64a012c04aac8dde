"""Format conversations for training from a declarative chat template, using only built-in Spark functions.

The template is a finite-state machine over roles. Its transitions define the valid turn order, and each turn
emits the template's text segments for its role, each with a loss mask flag.

Conversations are processed in parts of consecutive turn numbers. Each part is reduced to a summary that maps every
possible start state to its end state. Only these summaries are combined across a long conversation, and they
are merged hierarchically until one remains.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tillflow.functions.columns import ColumnOrName, floor_divide, map_lookup
from tillflow.llm.sections import with_sections
from tillflow.llm.tables import text_or_empty
from tillflow.operators.joins import join_dimension

START, INVALID = "start", "invalid"
ESCAPE = "&"


@dataclass(frozen=True)
class TurnFormat:
    """The markers around a role's text, and which segments (`opening`, `text`, `closing`) contribute to the loss."""

    opening: str
    closing: str
    loss: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template. `transitions[state][role]` is the next state, from `start`; other transitions are invalid.

    A role missing from `turns` is rendered as `role_marker` and the role name, followed by the `other_turn` format.
    """

    turns: Mapping[str, TurnFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    role_marker: str = "[ROLE]"
    other_turn: TurnFormat = TurnFormat("[SAYS]", "[/SAYS]")

    def __post_init__(self):
        openings = [self.role_marker, *(turn.opening for turn in self._all_turns)]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening marker of its own")
        for marker in self.markers:
            if ESCAPE in marker or not re.match(r"[^0-9;]", marker):
                raise ValueError(
                    f"The marker {marker!r} is empty or could be mistaken for an escape"
                )
        for first, second in product(self.markers, repeat=2):
            if (first != second and first in second) or any(
                second.startswith(first[i:]) for i in range(1, len(first))
            ):
                raise ValueError(
                    f"The markers {first!r} and {second!r} overlap, so a text could imitate one"
                )

    @property
    def _all_turns(self) -> list[TurnFormat]:
        return [*self.turns.values(), self.other_turn]

    @property
    def markers(self) -> list[str]:
        return sorted(
            {
                self.role_marker,
                *(
                    marker
                    for turn in self._all_turns
                    for marker in (turn.opening, turn.closing)
                ),
            }
        )

    @property
    def states(self) -> list[str]:
        targets = (
            target
            for by_role in self.transitions.values()
            for target in by_role.values()
        )
        return list(dict.fromkeys([START, INVALID, *self.transitions, *targets]))

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """The (control string, escape sequence) pairs, starting with the escape character itself."""
        return [
            (control, f"{ESCAPE}{index};")
            for index, control in enumerate([ESCAPE, *self.markers])
        ]


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("<s>", "</s>", loss=("text",)),
    },
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 256,
    group_limit: int = 4096,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, returning one row per `part_turns` turn numbers.

    Each row has `conv_id`, `part`, `section`, `segments` (structs of `text` and a `loss` flag) and `text` (the
    concatenated segments). No task collects more than `group_limit` turns, so a larger part, caused by duplicate or
    null turn numbers, is split into sections. Order by `part` and `section` to reconstruct a conversation.

    Each row also has the conversation's row count in `parts`, its `status` (`complete`, `unfinished` or `invalid`)
    and `invalid_turn`, the turn of the first invalid transition. Invalid conversations are formatted too, so
    filtering is left to the caller.

    Null roles and texts are treated as empty, null turns sort last, and ties are broken by role and text.
    Duplicate rows count as separate turns. A null `conv_id` is a regular key, other columns are ignored, and empty
    input produces empty output.
    """
    if group_limit < 2:
        raise ValueError(
            "group_limit must be at least 2, or summaries could never be combined"
        )
    turn = col("turn").cast("long")
    part = coalesce(floor_divide(turn, part_turns), lit(2**63 - 1))
    df = turns_df.select(
        struct("conv_id", part.alias("part")).alias("place"),
        turn,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    df, _ = with_sections(df, "place", ["turn", "role", "text"], group_limit)
    df = df.withColumn("place", struct("place.conv_id", "place.part", "section"))
    segments = flatten(transform("turns", lambda turn: _build_segments(turn, template)))
    parts_df = _group_turns_by_part(df, "turn", "role", "text").select(
        "place", segments.alias("segments")
    )
    return parts_df.join(
        _validate_transitions(
            _group_turns_by_part(df, "turn", "role"), template, group_limit
        ),
        "place",
    ).select(
        "place.*",
        "segments",
        array_join("segments.text", "").alias("text"),
        "parts",
        "status",
        "invalid_turn",
    )


def escape(text: ColumnOrName, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Replace the template's markers with escape sequences. The inverse of `unescape`."""
    for control, escaped in template.escapes:
        text = replace(text, lit(control), lit(escaped))
    return text


def unescape(
    text: ColumnOrName, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    for control, escaped in reversed(template.escapes):
        text = replace(text, lit(escaped), lit(control))
    return text


def parse_turns(
    formatted: ColumnOrName, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse formatted text back into the `role` and original `text` of each turn."""

    def build_block_pattern(turn: TurnFormat) -> str:
        return f"{re.escape(turn.opening)}(.*?){re.escape(turn.closing)}"

    role_patterns = {
        role: build_block_pattern(turn) for role, turn in template.turns.items()
    }
    fallback_pattern = f"{re.escape(template.role_marker)}(.*?){build_block_pattern(template.other_turn)}"

    def parse_block(block: Column) -> Column:
        role, text = (
            regexp_extract(block, f"(?s){fallback_pattern}", group) for group in (1, 2)
        )
        role = unescape(role, template)
        for name, pattern in role_patterns.items():
            is_role = block.startswith(template.turns[name].opening)
            role = when(is_role, name).otherwise(role)
            text = when(is_role, regexp_extract(block, f"(?s){pattern}", 1)).otherwise(
                text
            )
        return struct(role.alias("role"), unescape(text, template).alias("text"))

    combined_pattern = "(?s)" + "|".join([*role_patterns.values(), fallback_pattern])
    return transform(
        regexp_extract_all(formatted, lit(combined_pattern), 0), parse_block
    )


def _group_turns_by_part(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy("place").agg(
        sort_array(collect_list(struct(*fields))).alias("turns")
    )


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    def render_turn(turn_format: TurnFormat, *prefix: Column) -> Column:
        texts = {
            "opening": concat(*prefix, lit(turn_format.opening)),
            "text": escape(turn["text"], template),
            "closing": lit(turn_format.closing),
        }
        flagged = (
            (text.alias("text"), lit(name in turn_format.loss).alias("loss"))
            for name, text in texts.items()
        )
        return array(*(struct(*segment) for segment in flagged))

    segments = render_turn(
        template.other_turn, lit(template.role_marker), escape(turn["role"], template)
    )
    for role, turn_format in template.turns.items():
        segments = when(turn["role"] == role, render_turn(turn_format)).otherwise(
            segments
        )
    return segments


def _validate_transitions(
    parts_df: DataFrame, template: ChatTemplate, group_limit: int
) -> DataFrame:
    """Run the state machine on each part from every state, compose the results, and join back the final status."""

    def make_outcome(state: Column, turn: Column) -> Column:
        return struct(state.alias("state"), turn.cast("long").alias("turn"))

    def advance_if_valid(acc: Column, next_outcome: Column) -> Column:
        return when(acc["state"] == INVALID, acc).otherwise(next_outcome)

    transitions = {
        f"{state}\n{role}": target
        for state, row in template.transitions.items()
        for role, target in row.items()
    }

    def apply_turn(acc: Column, turn: Column) -> Column:
        target = map_lookup(concat_ws("\n", acc["state"], turn["role"]), transitions)
        return advance_if_valid(
            acc, make_outcome(coalesce(target, lit(INVALID)), turn["turn"])
        )

    def apply_part(acc: Column, part: Column) -> Column:
        return advance_if_valid(
            acc, map_from_arrays(states, part["outcomes"])[acc["state"]]
        )

    def compute_outcomes(
        steps: str, merge: Callable[[Column, Column], Column]
    ) -> Column:
        outcomes = transform(
            states,
            lambda state: aggregate(steps, make_outcome(state, lit(None)), merge),
        )
        return outcomes.alias("outcomes")

    states = lit(template.states)
    parts_df = parts_df.withColumns(
        {"conversation": struct("place.conv_id"), "parts": lit(1)}
    )
    summaries_df = parts_df.select(
        "conversation", "place", "parts", compute_outcomes("turns", apply_turn)
    )
    is_split = True
    while is_split:
        sectioned_df, is_split = with_sections(
            summaries_df, "conversation", ["place"], group_limit
        )
        steps = sort_array(collect_list(struct("place", "outcomes")))
        summaries_df = (
            sectioned_df.groupBy("conversation", "section")
            .agg(F.sum("parts").alias("parts"), steps.alias("steps"))
            .select(
                "conversation",
                col("section").alias("place"),
                "parts",
                compute_outcomes("steps", apply_part),
            )
        )

    final_outcome = col("outcomes")[template.states.index(START)]
    is_invalid = final_outcome["state"] == INVALID
    status = when(is_invalid, INVALID).when(
        final_outcome["state"].isin(*template.final_states), "complete"
    )
    status_columns = {
        "status": status.otherwise("unfinished"),
        "invalid_turn": when(is_invalid, final_outcome["turn"]),
    }
    status_df = summaries_df.withColumns(status_columns).select(
        "conversation", "parts", *status_columns
    )
    return join_dimension(
        parts_df.select("conversation", "place"), status_df, "conversation", "inner"
    )
