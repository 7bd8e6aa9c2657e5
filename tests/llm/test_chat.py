"""Tests for prefix-target expansion and its round trip. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lotwise.llm.chat import ChatTemplate, build_prefix_examples, compute_control_totals
from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return in_order(expected)


def test_builds_one_example_per_reply_with_loss_only_on_that_reply(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)] + [
        (2, 0, "user", "unanswered")
    ]
    first = "<|system|>\nt0</s>\n<|user|>\nt1</s>\n<|assistant|>\nt2</s>\n"
    second = f"{first}<|user|>\nt3</s>\n<|assistant|>\nt4</s>\n"
    assert collect_sorted_rows(
        build_prefix_examples(table(spark, rows, TURNS_SCHEMA))
    ) == [
        (1, 0, 0, first, first.index("t2"), first.index("t2") + 2, False),
        (1, 1, 0, second, second.index("t4"), second.index("t4") + 2, True),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_edge_case_turns_and_control_strings_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, "\\", "<", "|", ">", "/s", "\n", "$1", "é", "🙂"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = ["user", "assistant", "assistant", None, "tool|>\n", "\\"]
    rows = [
        (n % 40 or None, rng.choice([None, 0, 1, 2, 3]), rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    rows += rows[30:50]
    conversations = with_extra_columns(
        table(spark, rows, TURNS_SCHEMA), "at", "piece", "example", "_slice"
    )
    examples = build_prefix_examples(conversations, template, keep_unanswered=True)
    assert collect_sorted_rows(
        compute_control_totals(examples, template), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)

    full_text = "".join(
        text for (text,) in collect_sorted_rows(examples.where("is_last"), "text")
    )
    assert full_text.count(template.turn_end) == len(rows) and "[INST]" not in full_text


def test_large_conversation_is_sliced_and_chunked_into_bounded_rows(spark, as_if_large):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(121)
    ]
    rows += [(conv_id, 0, "assistant", "short") for conv_id in range(2, 30)]
    conversations = table(spark, rows, TURNS_SCHEMA)
    chunks = build_prefix_examples(conversations, keep_unanswered=True, row_chars=100)
    assert collect_sorted_rows(
        compute_control_totals(chunks), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)

    reassembled = defaultdict(str)
    for example, _, text in collect_sorted_rows(
        chunks.where("conv_id = 1"), "example", "offset", "text"
    ):
        assert len(text) < 130
        reassembled[example] += text
    turns = [f"<|{role}|>\n{text}</s>\n" for *_, role, text in rows[:121]]
    assert reassembled == {
        example: "".join(turns[: 2 * example + 2]) for example in range(61)
    }


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_control_totals(
            build_prefix_examples(table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
