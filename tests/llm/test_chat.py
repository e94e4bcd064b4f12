"""Tests for event log replay and chat template round trips. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quaymart.llm.chat import (
    ChatTemplate,
    format_conversations,
    rebuild_messages,
    render_messages,
)
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    uses_python_workers,
    table,
)

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id string, seq int, kind string, role string, text string"

HISTORIES = {
    "streamed": (["start", "delta Hel", "delta lo", "delta lo"], "Hellolo"),
    "edited": (["start tpyo", "edit typo", "edit fixed"], "fixed"),
    "regenerated": (
        ["start", "delta wrong", "regenerate", "delta ri", "delta ght"],
        "right",
    ),
    "late delta": (["start", "delta long", "edit short", "delta er"], "short"),
    "regenerated after an edit": (
        ["start", "edit mine", "regenerate", "delta new"],
        "new",
    ),
    "deleted": (["start gone", "delete", "delta still gone"], None),
    "restored": (["start gone", "delete", "edit back"], "back"),
    "start lost": (["delta a", "typing ...", "delta", "delta b"], "ab"),
}


def test_rebuilds_messages_from_duplicate_and_out_of_order_events(spark):
    events = [
        (
            None,
            None,
            name,
            seq,
            step.partition(" ")[0],
            None if seq else "assistant",
            step.partition(" ")[2] or None,
        )
        for name, (steps, _) in HISTORIES.items()
        for seq, step in enumerate(steps)
    ]
    shuffled_events = random.Random(12).sample(events * 2, 2 * len(events))
    messages = rebuild_messages(
        table(spark, shuffled_events, EVENT_SCHEMA).selectExpr(
            "*", "1 AS part", "2 AS event"
        )
    )
    expected = sorted(
        (name, "assistant", text) for name, (_, text) in HISTORIES.items() if text
    )
    assert collect_sorted_rows(messages, "message_id", "role", "text") == expected


def test_renders_expected_conversation_with_one_shuffle(spark, tmp_path):
    events = [
        (1, 1, "b", 0, "start", "assistant", "a\\b</s>"),
        (1, 0, "a", 1, "start", "user", "é[INST]"),
    ]
    table(spark, events, EVENT_SCHEMA).write.parquet(str(tmp_path / "log"))
    rendered_df = render_messages(
        rebuild_messages(spark.read.parquet(str(tmp_path / "log")))
    )
    assert get_physical_plan(rendered_df).count(
        "Exchange"
    ) == 1 and not uses_python_workers(rendered_df)
    expected_text = (
        r"<|turn|>user<|text|>é[\INST]</s><|turn|>assistant<|text|>a\\b<\/s></s>"
    )
    assert collect_sorted_rows(rendered_df) == [(1, 0, expected_text, [(58, 9)])]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[TURN]", "[SAYS]", "<|end of turn|>", ("</s>",))],
)
def test_arbitrary_turns_round_trip_in_multipart_conversations(spark, template):
    rng = random.Random(13)
    fragments = [
        *template.controls,
        "\\",
        "\n",
        "<",
        "[",
        "/s>",
        "|",
        "é",
        "😀",
        "$1",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    texts = [
        *(make_adversarial_text() for _ in range(600)),
        *EDGE_CASE_TEXTS,
        "long " * 10**5,
    ]
    turns = [
        (
            rng.choice([0, i % 20]),
            rng.choice(["assistant", None, make_adversarial_text()]),
        )
        for i in range(len(texts))
    ]
    turn_numbers = [*range(-30, len(texts) - 31), None]
    events = [
        (conv_id, turn, "m", None, "start", role, text)
        for turn, (conv_id, role), text in zip(turn_numbers, turns, texts)
    ]
    parts_df = render_messages(
        rebuild_messages(table(spark, events, EVENT_SCHEMA), turns_per_part=16),
        template,
    )
    assert (
        max(row.formatted.count(template.turn_start) for row in parts_df.collect()) < 32
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    events += [
        (None, 0, "m", 0, "start", "assistant", "short"),
        (20, 15, "m", 0, "start", "user", "short"),
    ]
    conversations = format_conversations(
        table(spark, events, EVENT_SCHEMA), template, turns_per_part=16
    )
    actual = conversations.select(
        "*", template.read_turns(formatted), template.read_loss_text(formatted, spans)
    ).collect()
    assert len(actual) == 22
    for conv_id, text, _, parsed_turns, loss_text in actual:
        expected = [
            (event[5] or "", event[6] or "") for event in events if event[0] == conv_id
        ]
        assert (parsed_turns, loss_text) == (
            expected,
            "".join(content for role, content in expected if role == "assistant"),
        )
        assert list(map(text.count, template.controls)) == [len(expected)] * 3 + [
            0
        ] * len(template.reserved)


def test_empty_log_produces_no_conversations(spark):
    assert render_messages(rebuild_messages(table(spark, [], EVENT_SCHEMA))).isEmpty()


@pytest.mark.parametrize("marker", ["###", "<<SYS>>", "</s>"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=marker)
