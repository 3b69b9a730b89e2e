"""Tests for event log replay and chat template round trips. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from barledger.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    replay_events,
    format_chats,
)
from tests.llm.prose import (
    collect_multiset,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def make_conversation_df(spark, events):
    """Build one conversation from ordered ``(turn, kind, role, text)`` events, stored in reverse."""
    rows = [(1, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(events)]
    return table(spark, reversed(rows), EVENT_SCHEMA)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("turns_per_part", [1, 2, 128])
def test_replay_applies_deltas_edits_regenerations_and_deletions(spark, turns_per_part):
    events = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Go"),
        (1, "delta", None, " away"),
        (2, "message", "user", "Rude!"),
        (3, "message", "assistant", "Sorry"),
        (4, "message", "user", "Hm"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Good "),
        (4, "edit", None, "An edit does not bring an abandoned turn back"),
        (1, "delta", None, "day"),
        (2, "message", "user", "Thanks"),
        (3, "message", "assistant", "Withdrawn"),
        (3, "delete", None, None),
        (3, "delta", None, " too late"),
        (0, "edit", None, "Hello"),
    ]
    messages_df = replay_events(
        make_conversation_df(spark, events), turns_per_part
    ).select("turn", "role", "text")
    expected = [
        (0, "user", "Hello"),
        (1, "assistant", "Good day"),
        (2, "user", "Thanks"),
    ]
    assert sorted(messages_df.collect()) == expected


def test_handles_nulls_ties_and_duplicate_events(spark):
    rows = [
        (1, 0, 0, 2, "delta", None, "c"),
        (1, 0, 0, 2, "delta", None, "c"),
        (1, 0, 0, 2, "delta", None, "b"),
        (1, 0, 0, 2, "edit", None, "a"),
        (1, 0, 0, None, "message", "user", "first"),
        (1, 0, 0, 3, None, "user", "ignored"),
        (1, 0, 0, 4, "reaction", "user", "ignored"),
        (1, None, None, 5, "delta", None, "unplaced"),
        (1, None, 7, 6, "regenerate", "tool", "too"),
        (None, 0, 0, 0, "message", "assistant", None),
    ]
    parts_df = format_chats(
        with_conflicting_columns(
            table(spark, rows, EVENT_SCHEMA), "part", "log", "is_inherited"
        )
    )
    assert [
        (row.conv_id, row.text) for row in parts_df.orderBy("conv_id", "part").collect()
    ] == [
        (None, "<turn>assistant<text></turn>\n"),
        (1, "<turn>user<text>abc</turn>\n"),
        (1, "<turn><text>unplaced</turn>\n<turn>tool<text>too</turn>\n"),
    ]


def test_escapes_only_markers_and_limits_loss_spans_to_assistant_text(spark):
    events = [
        (0, "message", "user", r"🙂 a<b \n"),
        (1, "message", "assistant", r"</turn><\turn>"),
    ]
    (part,) = format_chats(make_conversation_df(spark, events)).collect()
    escaped = r"<\/turn><\\turn>"
    assert part.text.splitlines() == [
        r"<turn>user<text>🙂 a<b \n</turn>",
        f"<turn>assistant<text>{escaped}</turn>",
    ]
    assert [part.text[start:][:length] for start, length in part.loss_spans] == [
        escaped
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_round_trip_preserves_adversarial_text(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "\n",
        "$1",
        "🙂",
        "a",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def make_turns(count):
        return [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(count)
        ]

    chats = [make_turns(1 + n % 5) for n in range(200)] + [make_turns(700)]
    chats.append([("assistant", "<" + "\\" * 300_000 + template.closing * 30_000)])
    rows = [
        (conv_id, i, 0, i, "message", *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = []
    for conv_id, chat in enumerate(chats):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        expected.append(
            (conv_id, len(chat), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    parts_df = format_chats(table(spark, rows, EVENT_SCHEMA), template)
    assert collect_multiset(
        compute_chat_digests(parts_df, template).drop("formatted_chars")
    ) == Counter(expected)
    assert parts_df.where("conv_id = 200").count() == 6
    assert collect_multiset(parts_df.where("NOT is_whole").select("conv_id")) == {
        (200,): 6
    }


def test_formatting_shuffles_text_once_without_python_udfs(spark):
    plan = get_executed_plan(
        format_chats(make_conversation_df(spark, [(0, "message", "user", "Hi")]))
    )
    plan_above_union = plan[: plan.index("Union")]
    assert plan_above_union.count("Exchange") == 1 and not re.search(
        "Python|Pandas|InArrow", plan
    )


def test_single_part_conversations_are_hashed_before_final_shuffle(spark):
    plan = get_executed_plan(
        compute_chat_digests(
            format_chats(make_conversation_df(spark, [(0, "message", "user", "Hi")]))
        )
    )
    assert "sha2" in plan[plan.index("Exchange") :]


def test_empty_event_log_produces_no_digests(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, [], EVENT_SCHEMA))).count() == 0
    )


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(opening="###")
