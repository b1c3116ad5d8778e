"""Tests for chat templating and reply expansion. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import astuple
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from edgeframe.llm.chat import (
    ChatTemplate,
    conversation_digests,
    expand_replies,
    extract_loss_text,
)
from edgeframe.sources.tables import literal_table
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_sorted_turns(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    conversations.pop(None, None)
    return {
        i: [turn[2:] for turn in sorted(turns)] for i, turns in conversations.items()
    }


def compute_expected_digests(rows) -> list[tuple]:
    digests = []
    for conv_id, turns in group_sorted_turns(rows).items():
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (serialized_turns, loss_text)
        )
        digests.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return digests


def test_expands_each_reply_into_example_with_context(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "a<b"),
        ("user", "</turn>"),
        ("assistant", "ok"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*messages, ("user", "bye")])]
    first_text = "<turn>user<text>hi</turn><turn>assistant<text>a<b</turn>"
    second_text = (
        first_text + r"<turn>user<text><\/turn></turn><turn>assistant<text>ok</turn>"
    )
    examples = sorted(
        expand_replies(literal_table(spark, rows[::-1], TURN_SCHEMA)).collect()
    )
    assert [row[:4] for row in examples] == [
        (1, 2, False, first_text),
        (1, 4, False, second_text),
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "a<b",
        "ok",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("$|start|", "$|sep|\n", "$|end|")]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng, markers = random.Random(0), astuple(template)
    fragments = [
        *markers,
        *(m[1:] for m in markers),
        *(m[:3] for m in markers),
        markers[0][0],
        "\\",
    ]

    def make_adversarial_text() -> str:
        return "".join(
            rng.choices([*fragments, "$1", "\U0001f600"], k=rng.randint(0, 6))
        )

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            i % 30,
            i,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(400)
    ]
    rows += [
        (40, rng.choice([None, 1, 2]), rng.choice(roles), text)
        for text in EDGE_CASE_TEXTS * 2
    ]
    rows += [(41, 0, "user", "unanswered"), (42, 0, "assistant", "long " * 200_000)]
    rows += [rows[0], (None, 0, "assistant", "stray")]
    turns = with_conflicting_columns(literal_table(spark, rows, TURN_SCHEMA))
    examples = expand_replies(
        turns, template, keep_unanswered=True, examples_per_task=3
    )

    parsed = examples.select(
        "conv_id", template.parse(F.col("text")), extract_loss_text(template)
    )
    assert bag(parsed) == bag(
        (conv_id, messages[:n], text if role == "assistant" else "")
        for conv_id, messages in group_sorted_turns(rows).items()
        for n, (role, text) in enumerate(messages, 1)
        if role == "assistant" or n == len(messages)
    )
    digests = conversation_digests(examples, template).collect()
    assert bag(row[:5] for row in digests) == bag(compute_expected_digests(rows))


@pytest.mark.parametrize("markers", ["<a> [b] <c>", "<a <ab <c", "## #b #c"])
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())


def test_empty_input(spark):
    assert (
        conversation_digests(
            expand_replies(literal_table(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
