"""Rebuild conversations from a chat service's event log and render them for training.

The log is shuffled once, by conversation. Event aggregation and rendering both reuse that partitioning.
Conversations are split into parts with a bounded number of turns, so a very long conversation is
distributed across many tasks and never has to fit in a single row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.llm.frames import concat_bytes, bind_once, split_by_bitmap_filter

START, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 1024

_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of
    each control string (a marker or ``reserved`` string). Each control string is a single bracketed
    name, so they never overlap and cannot be formed by concatenating a text with adjacent content.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        matches = (
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        )
        if not all(matches) or len(set(self.controls)) < len(self.controls):
            raise ValueError(
                f"control strings must differ, and be one name in brackets: {self.controls}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a rendered conversation into the role and text of each turn."""
        turn_pattern = f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.text_start)}(.*?){re.escape(self.turn_end)}"
        return F.zip_with(
            *(
                F.regexp_extract_all(formatted, F.lit(turn_pattern), group)
                for group in (1, 2)
            ),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by the loss spans of a rendered conversation."""

        def extract_spans(data: Column) -> Column:
            return concat_bytes(
                F.transform(
                    loss_spans,
                    lambda span: F.substring(data, span.start + 1, span.length),
                )
            )

        return self.unescape(
            bind_once(formatted.cast("binary"), extract_spans).cast("string")
        )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format an event log as one row per conversation: conv_id, ``formatted`` and ``loss_spans``.

    See ``rebuild_messages`` for event semantics and ``render_messages`` for the output format. Conversations
    without messages are omitted. Only multi-part conversations need a second shuffle, to concatenate their parts.
    """
    single_part, multi_part = format_parts(events, template, turns_per_part)
    return single_part.drop("part").union(concat_parts(multi_part))


def format_parts(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Return two ``render_messages`` results: known single-part conversations, and the parts of all others."""
    multi_part_events, single_part_events = split_by_bitmap_filter(
        events, "conv_id", events.filter(_part_index(turns_per_part) != 0)
    )
    single_part, multi_part = (
        render_messages(rebuild_messages(df, turns_per_part), template)
        for df in (single_part_events, multi_part_events)
    )
    return single_part, multi_part


def rebuild_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log and return the final messages: conv_id, part, turn, message_id, role and text.

    ``events`` has a message key (conv_id, an integer turn and message_id), seq (of any orderable
    type), kind, role and text. Events are applied in seq order:

    - ``start`` and ``regenerate`` reset the text, and each ``delta`` appends to it.
    - ``edit`` replaces the text and ends the stream, so deltas still in flight are ignored.
    - ``delete`` removes the message, unless a later event restores it.

    A message takes its last non-null role. Missing roles and texts become empty strings, a null seq
    sorts first, and a null id or turn is treated as a regular key value. Events are deduplicated,
    and ties in seq are broken by kind, role and text. Unknown kinds and extra columns are ignored.
    """
    event = F.struct("seq", "kind", "role", "text").alias("event")
    message_logs = (
        events.filter(F.col("kind").isin(*KINDS))
        .select(
            "conv_id",
            _part_index(turns_per_part).alias("part"),
            "turn",
            "message_id",
            event,
        )
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )
    initial_state = _message_state(
        seen=0, first=1, pieces=0, streaming=True, deleted=False, role=""
    )
    message = F.aggregate(
        "log",
        initial_state,
        _apply_event,
        lambda state: F.when(~state.deleted, F.array(_finalize_message(state))),
    )
    return message_logs.select(
        "conv_id", "part", "turn", "message_id", F.inline(message)
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render messages as one row per conversation part: conv_id, part, ``formatted`` and ``loss_spans``.

    ``messages`` come from ``rebuild_messages`` and are rendered in order of turn (nulls last), then id.
    The spans hold the start and length, in UTF-8 bytes, of each text from ``trained_role``.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    turns = messages.withColumns(
        {"header": header, "body": template.escape(F.col("text"))}
    )
    span = F.struct(
        F.octet_length("header").cast("bigint").alias("start"),
        F.octet_length("body").alias("length"),
    )
    rendered = turns.withColumns(
        {
            "formatted": F.concat("header", "body", F.lit(template.turn_end)),
            "loss_spans": F.when(
                F.col("role") == trained_role, F.array(span)
            ).otherwise(F.array()),
        }
    )
    return _concat_formatted(
        rendered, ["conv_id", "part"], [F.asc_nulls_last("turn"), F.col("message_id")]
    )


def concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the parts from ``render_messages``, for callers that need one row per conversation."""
    return _concat_formatted(parts, ["conv_id"], [F.col("part")])


def _part_index(turns_per_part: int) -> Column:
    return F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(_LAST_PART))


def _message_state(**fields) -> Column:
    """Build the state struct. Text is tracked as a slice of ``pieces`` events from ``first`` to avoid a copy per delta."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _apply_event(state: Column, event: Column) -> Column:
    is_delta = event.kind == DELTA
    return _message_state(
        seen=state.seen + 1,
        first=F.when(is_delta, state.first).otherwise(state.seen + 1),
        pieces=F.when(is_delta, state.pieces + state.streaming.cast("int")).otherwise(
            1
        ),
        streaming=F.when(is_delta, state.streaming).otherwise(
            event.kind.isin(START, REGENERATE)
        ),
        deleted=F.when(is_delta, state.deleted).otherwise(event.kind == DELETE),
        role=F.coalesce(event.role, state.role),
    )


def _finalize_message(state: Column) -> Column:
    text = F.array_join(F.slice(F.col("log.text"), state.first, state.pieces), "")
    return F.struct(state.role.alias("role"), text.alias("text"))


def _concat_formatted(
    segments: DataFrame, group_cols: list[str], order_cols: list[Column]
) -> DataFrame:
    """Concatenate the ``formatted`` texts of each group and shift their ``loss_spans`` offsets to match."""
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = segments.withColumn(
        "start", F.zeroifnull(F.sum(F.octet_length("formatted")).over(preceding_rows))
    )
    shifted_spans = F.transform(
        "loss_spans", lambda span: span.withField("start", span.start + F.col("start"))
    )
    sorted_segments = F.sort_array(
        F.collect_list(
            F.struct("start", "formatted", shifted_spans.alias("loss_spans"))
        )
    )
    return (
        with_offsets.groupBy(*group_cols)
        .agg(sorted_segments.alias("pieces"))
        .selectExpr(
            *group_cols,
            "array_join(pieces.formatted, '') AS formatted",
            "flatten(pieces.loss_spans) AS loss_spans",
        )
    )
