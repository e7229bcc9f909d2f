"""Tests for per-participant chat samples. All speakers and turns are synthetic."""

import re

from clickloom.llm.chat import (
    PART_CHARS,
    TURN_CHARS,
    ChatTemplate,
    build_participant_samples,
)
from tests.llm.corpus import create_df
from tests.support import physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, speaker string, text string"
PLAIN_TEMPLATE = ChatTemplate(
    system="[", user="{name}: ", assistant="me: ", end_of_turn=".", separator="|"
)


def get_message_texts(sample, trained=None):
    messages = [
        message for message in sample.messages if trained in (None, message.trained)
    ]
    return [sample.text[message.start : message.stop] for message in messages]


def test_each_participant_is_the_assistant_once(spark):
    dialogue = [
        ("system", "Be brief"),
        ("ada", "Tea? 🍵"),
        ("bo", "Yes"),
        ("cy", "No"),
        ("ada", "Two"),
    ]
    turns = [(1, index, *turn) for index, turn in enumerate(dialogue)]
    samples_df = build_participant_samples(
        create_df(spark, reversed(turns), TURNS_SCHEMA)
    )
    samples = {sample.participant: sample for sample in samples_df.collect()}

    assert samples["bo"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ada\nTea? 🍵<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=cy\nNo<|im_end|>\n"
        "<|im_start|>user name=ada\nTwo<|im_end|>\n"
    )
    assert [m.role for m in samples["bo"].messages] == [
        "system",
        "user",
        "assistant",
        "user",
        "user",
    ]
    assert sorted(samples) == ["ada", "bo", "cy"]
    for name, sample in samples.items():
        assistant_texts = [
            f"{text}<|im_end|>" for speaker, text in dialogue if speaker == name
        ]
        assert get_message_texts(sample, trained=True) == assistant_texts
        assert get_message_texts(sample) == [
            f"{text}<|im_end|>" for _, text in dialogue
        ]
        assert sample.trained_chars == sum(map(len, assistant_texts))
    assert not re.search("Python|Arrow|Pandas", physical_plan(samples_df))


def test_handles_edge_case_turns(spark):
    long_text = "x" * 400_000
    turns = [
        *[(1, 0, "a", "twice")] * 2,
        (1, None, "a", "last"),
        (1, 1, "b", None),
        (1, 1, None, "tied"),
        (2, 0, "system", "alone"),
        (None, 0, "a", long_text),
    ]
    turns_df = create_df(
        spark,
        [(*turn, 9, "x") for turn in turns],
        f"{TURNS_SCHEMA}, part int, participant string",
    )
    samples = build_participant_samples(turns_df, template=PLAIN_TEMPLATE).collect()
    assert {(row.conv_id, row.part, row.participant): row.text for row in samples} == {
        (1, 0, "a"): "me: twice.|unknown: tied.|b: .|me: last.|",
        (1, 0, "b"): "a: twice.|unknown: tied.|me: .|a: last.|",
        (2, 0, None): "[alone.|",
        (None, 0, "a"): f"me: {long_text}.|",
    }
    assert build_participant_samples(turns_df.limit(0)).isEmpty()


def test_splits_oversized_conversation_without_losing_turns(cramped):
    turns = [
        (1, n, "ab"[n % 2], f"{n:03d}" * (500 if n == 77 else 1)) for n in range(300)
    ]
    turns_df = create_df(
        cramped, [*turns, turns[5], (2, 0, "a", "short")], TURNS_SCHEMA
    )
    samples = build_participant_samples(
        turns_df, template=PLAIN_TEMPLATE, part_chars=4 * (TURN_CHARS + 3)
    ).collect()
    split_samples = sorted(
        (row for row in samples if row.conv_id == 1), key=lambda row: row.part
    )
    assert max(len(sample.messages) for sample in split_samples) == 4
    for name in "ab":
        trained_texts = [
            text
            for row in split_samples
            if row.participant == name
            for text in get_message_texts(row, True)
        ]
        assert trained_texts == [
            f"{text}." for _, _, speaker, text in turns if speaker == name
        ]
    assert [row.text for row in samples if row.conv_id == 2] == ["me: short.|"]


def test_preserves_long_prompt_before_reply(spark):
    prompt = "x" * PART_CHARS
    turns = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", prompt),
        (1, 2, "assistant", "No"),
    ]
    samples_df = build_participant_samples(
        create_df(spark, turns, TURNS_SCHEMA), template=PLAIN_TEMPLATE
    )
    assistant_parts = (
        samples_df.where("participant = 'assistant'").orderBy("part").collect()
    )
    assert [(row.part, row.trained_chars) for row in assistant_parts] == [
        (0, 0),
        (1, 3),
    ]
    assert (
        "".join(row.text for row in assistant_parts)
        == f"[Be brief.|user: {prompt}.|me: No.|"
    )


def test_parts_concatenate_to_full_dialogue_per_participant(any_session):
    speakers = {
        1: ["system", "a", None, "b", "a", "c"],
        None: "dde",
        2: ["system", None],
        3: "f",
    }
    turns = [
        (conv_id, n, name, f"t{n}")
        for conv_id in speakers
        for n, name in enumerate(speakers[conv_id])
    ]
    turns_df = create_df(any_session, turns, TURNS_SCHEMA)

    def render_dialogues(part_chars):
        samples_df = build_participant_samples(
            turns_df, template=PLAIN_TEMPLATE, part_chars=part_chars
        )
        dialogues = {}
        for row in samples_df.orderBy("part").collect():
            key = row.conv_id, row.participant
            dialogues[key] = dialogues.get(key, "") + row.text
        return dialogues

    assert render_dialogues(TURN_CHARS + 2) == render_dialogues(PART_CHARS)
