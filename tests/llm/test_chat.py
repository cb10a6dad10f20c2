"""Tests for chat event compaction and transcript formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from centavo.llm import chat
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import table, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id long, message_id long, seq long, kind string, role string, text string"
)


def run_event_compaction(spark, events: list[tuple]) -> list[tuple]:
    shuffled = random.Random(0).sample(events, len(events))
    return collect_rows(
        chat.replay_events(table(spark, EVENTS_SCHEMA, shuffled)).drop("part")
    )


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 0, "message", "user", "Helo"),
        (1, 1, 1, "delta", "assistant", "Bad "),
        (1, 1, 2, "delta", None, "answer"),
        (1, 0, 3, "edit", None, "Hello"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "Good"),
        (1, 1, 10, "delta", None, " answer"),
        (1, 2, 11, "message", "user", "Oops"),
        (1, 2, 12, "delete", None, None),
        (1, 2, 13, "delta", None, "too late"),
        (1, 3, 14, "delete", "user", None),
        (1, 3, 15, "edit", None, "Back"),
        (2, 0, 0, "delta", "assistant", "ha"),
        (2, 0, 1, "delta", "assistant", "ha"),
    ]
    assert_same_rows(
        run_event_compaction(spark, events),
        [
            (1, 0, "user", "Hello"),
            (1, 1, "assistant", "Good answer"),
            (1, 3, "user", "Back"),
            (2, 0, "assistant", "haha"),
        ],
    )


def test_handles_nulls_ties_and_duplicate_events(spark):
    events = [
        *[(1, 0, 1, "delta", "user", "b")] * 3,
        (1, 0, 1, "delta", "user", "c"),
        (1, 0, 1, "message", "user", "a"),
        (1, 0, None, "message", "user", "superseded"),
        (1, 0, 2, None, "user", "ignored"),
        (1, 0, 3, "typing", "user", "ignored"),
        (None, None, None, "message", None, None),
        (None,) * 6,
    ]
    assert_same_rows(
        run_event_compaction(spark, events),
        [(1, 0, "user", "abc"), (None, None, "", "")],
    )


def test_transcript_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "😀 </s>"),
        ("assistant", "[INST]"),
        ("tool", "a<b"),
    ]
    events = table(
        spark,
        EVENTS_SCHEMA,
        [(1, n, 0, "message", *turn) for n, turn in enumerate(turns)],
    )
    [(_, _, text, n_turns, [span])] = collect_rows(
        chat.format_chats(with_conflicting_columns(events, "part"))
    )
    assert text == (
        "<s>[SYS]Be brief[/SYS][INST]😀 &#60;/s>[/INST][ANSWER]&#91;INST]</s>"
        "[ROLE]tool[/ROLE]a<b[/TURN]"
    )
    assert n_turns == 4 and text[span["start"] :][: span["length"]] == "&#91;INST]"


def test_adversarial_texts_round_trip_through_split_conversation(spark):
    rng = random.Random(1)
    fragments = [
        *"&#;[]<>/s\n😀",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST",
        "[ANSWER]",
        "&#60;",
        "&#38;",
        "91",
    ]
    roles = ["user", "assistant", "system", "", "[/ROLE]"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(2000)
    ]
    turns.append(("assistant", "long </s>" * 50_000))
    events = table(
        spark,
        EVENTS_SCHEMA,
        [(1, n, 0, "message", *turn) for n, turn in enumerate(turns)],
    )

    text, template = F.col("formatted"), chat.INSTRUCT
    parsed_columns = [
        template.read_turns(text),
        template.read_masked(text, F.col("loss_spans")),
    ]
    parts = collect_rows(
        chat.format_chats(events, part_messages=100)
        .orderBy("part")
        .select(*parsed_columns)
    )
    assert len(parts) == 21
    assert [(turn["role"], turn["text"]) for part, _ in parts for turn in part] == turns
    answers = [text for role, text in turns if role == "assistant"]
    assert [text for _, span_texts in parts for text in span_texts] == answers


@pytest.mark.parametrize("part_messages", [1, 2, 256])
def test_concatenated_parts_equal_unsplit_transcript(spark, request, part_messages):
    if part_messages == 1:
        request.getfixturevalue("no_broadcast")
    message_ids = {
        1: [0, 1, 2],
        2: [-3, 0, 700],
        3: [0, 1, 2, 3, 4],
        None: [300, 301, 600],
    }
    events = [
        (c, n, 0, "message", "assistant", "hi")
        for c, ids in message_ids.items()
        for n in ids
    ]
    events += [(3, n, 1, "delete", None, None) for n in range(3)]
    events += [(3, 1, 2, "delta", None, "too late"), (3, 2, 2, "edit", None, "hi")]
    parts = chat.format_chats(
        table(spark, EVENTS_SCHEMA, events), part_messages=part_messages
    )
    transcripts = dict.fromkeys(message_ids, "")
    span_texts = []
    for conv_id, _, text, _, spans in parts.orderBy("part").collect():
        transcripts[conv_id] += text
        span_texts += [text[span.start :][: span.length] for span in spans]
    assert transcripts == dict.fromkeys(message_ids, "<s>" + "[ANSWER]hi</s>" * 3)
    assert span_texts == ["hi"] * 12


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    chat.format_chats(
        table(spark, EVENTS_SCHEMA, [(1, 0, 0, "message", "user", "hi")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(chat.format_chats(table(spark, EVENTS_SCHEMA, []))) == []


def test_rejects_template_with_unescapable_control_strings():
    with pytest.raises(ValueError, match="control string"):
        chat.Template("<s>", {"user": ("<<SYS>>", "</s>")}, ("[A]", "[B]", "[C]"))
