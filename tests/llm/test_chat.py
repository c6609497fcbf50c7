"""Tests for chat normalization and formatting. All conversations are synthetic."""

import json
import random

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import assert_no_python_udfs, table, with_conflicting_columns
from voltloom.llm import chat_layouts
from voltloom.llm.chat_layouts import (
    ArrayMapping,
    ChatLayout,
    TurnMapping,
    normalize_conversations,
)
from voltloom.llm.chat_template import (
    CHATML_TEMPLATE,
    TAGGED_TEMPLATE,
    ChatTemplate,
    format_conversations,
)

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    texts = (
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    )
    return with_conflicting_columns(
        table(spark, enumerate(texts), "conv_id long, record string")
    )


def as_turns(pairs):
    return pairs and [{"role": role, "text": text} for role, text in pairs]


def make_conversations(spark, chats):
    rows = [(conv_id, as_turns(pairs), "stale") for conv_id, pairs in enumerate(chats)]
    schema_ddl = "conv_id long, turns array<struct<role: string, text: string>>, formatted string"
    return with_conflicting_columns(table(spark, rows, schema_ddl))


def test_all_layouts_normalize_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "A"}, {"type": "image"}, {"text": "B"}]
    cases = [
        (
            {"prompt": "Q", "completion": "A", "meta": {"tags": [1]}},
            "prompt_completion",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            SAMPLE_TURNS,
        ),
        (
            {"output": 42, "input": "I", "instruction": "Q", "system": "S"},
            "instruction_output",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "42")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            SAMPLE_TURNS,
        ),
        (
            {
                "prompt": "?",
                "messages": [{"role": None, "content": None}, {"content": parts}],
            },
            "messages",
            [("", ""), ("", "AB")],
        ),
        (
            {"contents": [{"role": "model", "parts": parts}]},
            "content_parts",
            [("assistant", "AB")],
        ),
        *[
            (invalid, None, None)
            for invalid in ({"text": "x"}, {"messages": []}, [1], "{broken", "", None)
        ],
    ]

    actual = normalize_conversations(records(spark, [record for record, *_ in cases]))

    expected = [
        (conv_id, layout, as_turns(turns))
        for conv_id, (_, layout, turns) in enumerate(cases)
    ]
    assert collect_sorted_rows(actual, "conv_id", "layout", "turns") == expected
    assert_no_python_udfs(actual)


def test_schema_fingerprint_depends_on_paths_not_order_or_values(spark):
    values = [{"a": 1, "b": [{"c": None}]}, {"b": [{"c": "x"}, {"c": 2}], "a": "y"}]
    values.append({"a": {"b": 1}})

    schema_profile = chat_layouts.profile_schemas(records(spark, values))

    assert collect_sorted_rows(schema_profile, "paths", "n_records") == [
        (["a", "b[].c"], 2),
        (["a.b"], 1),
    ]


def test_normalizes_custom_layout(spark):
    rounds = ArrayMapping(
        "log.rounds",
        [TurnMapping("user", ["ask"]), TurnMapping("assistant", ["reply.text"])],
    )
    layout = ChatLayout("rounds", ["log.rounds[].ask"], [rounds])
    record = json.dumps({"log": {"rounds": [{"ask": "Q", "reply": {"text": "A"}}] * 2}})
    duplicates = table(spark, [(None, record)] * 2, "conv_id long, record string")

    actual = normalize_conversations(duplicates, [layout]).select("turns").toArrow()

    assert actual["turns"].to_pylist() == [as_turns(SAMPLE_TURNS * 2)] * 2


def test_rows_are_aggregated_in_turn_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    schema_ddl = "conv_id long, turn long, role string, text string"

    actual = chat_layouts.turns_from_rows(
        table(spark, [*rows, rows[0], (None, 0, "", "")], schema_ddl)
    )

    expected_pairs = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
        ("user", "last"),
    ]
    assert collect_sorted_rows(actual) == [(1, as_turns(expected_pairs))]


def test_formatting_produces_expected_text_and_loss_spans(spark):
    chats = [[("user", r"\### </turn>"), ("assistant", "😀!"), (None, None)], [], None]

    actual = format_conversations(make_conversations(spark, chats))

    text = (
        "<turn>user\n\\0\\3 \\1</turn>\n<turn>assistant\n😀!</turn>\n<turn>\n</turn>\n"
    )
    assert collect_sorted_rows(actual, "conv_id", "formatted", "loss_spans") == [
        (0, text, [{"start": text.index("😀"), "end": text.index("😀") + 2}]),
        (1, "", []),
        (2, None, None),
    ]
    assert_no_python_udfs(actual)


@pytest.mark.parametrize(
    "template", [TAGGED_TEMPLATE, CHATML_TEMPLATE], ids=["tagged", "chatml"]
)
def test_adversarial_and_long_conversations_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [template.opening, template.closing, *template.reserved, "turn"]
    fragments += "\\\\01n#<>/|\n\ufeff😀"

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turn_counts = [*range(1, 40), 10_000]
    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(n)
        ]
        for n in turn_counts
    ]
    chats.append([("assistant", "long é " * 200_000)])

    actual = format_conversations(make_conversations(spark, chats), template).select(
        "conv_id",
        "formatted",
        template.read_turns("formatted"),
        template.read_loss_texts("formatted", "loss_spans"),
    )

    for chat, (_, text, turns, loss_texts) in zip(
        chats, collect_sorted_rows(actual), strict=True
    ):
        assert turns == as_turns(chat)
        assert loss_texts == [content for role, content in chat if role == "assistant"]
        assert text.count(template.opening) == text.count(template.closing) == len(chat)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(normalize_conversations(records(spark, []))).isEmpty()


@pytest.mark.parametrize("closing", ["", "##", "1end", "a\\b", "end\n", "turn>"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
