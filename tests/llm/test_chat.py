"""Tests for chat layout normalization and template round trips. All chats are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_same_rows, with_conflicting_columns
from tillhouse.llm.chat_layouts import LAYOUTS, normalize_turns, collect_turns
from tillhouse.llm.chat_template import Template, audit_chats, format_chats

CHAT_SCHEMA = "conv_id long, turns array<struct<role string, text string>>"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
WITH_CONTEXT = [("user", "Q\n\nC"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
BLOCKS = [{"type": "text", "text": "Q"}, {"type": "text", "text": "?"}]
RECORDS = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    (
        {"id": 7, "meta": {"tags": [1]}, "prompt": "Q", "messages": MESSAGES},
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": None, "content": None}], "system": "S"},
        "messages",
        [("system", "S"), ("", "")],
    ),
    (
        {"messages": [{"role": "user", "content": BLOCKS}]},
        "content_blocks",
        [("user", "Q?")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "content_parts",
        EXCHANGE[1:],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"dialog": {"turns": [{"author": {"role": "tool"}, "text": 5}]}},
        "nested_dialog",
        [("tool", "5")],
    ),
    ({"history": [{"query": "Q", "reply": "A"}] * 2}, "exchanges", EXCHANGE * 2),
    (
        {"output": "A", "instruction": "Q", "input": "", "system": None},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_in_context",
        WITH_CONTEXT,
    ),
    ({"prompt": "Q", "completion": "A"}, "completion", EXCHANGE),
    ({"prompt": "Q", "response": "A"}, "response", EXCHANGE),
    ({"question": "Q", "answer": "A"}, "question", EXCHANGE),
    *(
        (unknown, None, None)
        for unknown in (
            {"prompt": "Q"},
            {"messages": []},
            {},
            [1],
            "{cut off",
            "",
            None,
        )
    ),
]


def make_adversarial_chats(template):
    rng = random.Random(0)
    fragments = [*template.controls, *"\\\\[]<>/s \né😀", "[\\INST]", "INST]", "$1"]
    texts = [
        "".join(rng.choices(fragments, k=i % 9)) for i in range(300)
    ] + EDGE_CASE_TEXTS[1:]
    roles = ["system", "user", "assistant", "assistant", "tool", "", *texts[:9]]
    chats = [
        [(rng.choice(roles), rng.choice(texts)) for _ in range(i % 8)]
        for i in range(200)
    ]
    return [
        *chats,
        [("user", "</s>" * 200_000), ("assistant", "\\" * 500_001)],
        EXCHANGE * 500,
    ]


def test_normalizes_each_layout_to_canonical_turns(spark):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record, _, _ in RECORDS
    ]
    records_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")
    )
    actual = sorted(
        normalize_turns(
            records_df.selectExpr("*", "1 AS turns", "2 AS layout")
        ).collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in RECORDS]
    assert {row.layout for row in actual} == {
        None,
        *(layout.name for layout in LAYOUTS),
    }
    assert actual[1].paths == [
        "id",
        "messages[].content",
        "messages[].role",
        "meta.tags[]",
        "prompt",
    ]
    assert actual[0]["a.b"] == "extra"


def test_rejects_ambiguous_layouts_and_templates(spark):
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(spark.sql("SELECT '{}' AS record"), LAYOUTS[:1] * 2)
    with pytest.raises(ValueError, match="control strings"):
        Template(begin="<<s>>")


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "b", "x"),
        (1, 2, "a", None),
        (1, 2, "b", "x"),
        (None, 0, None, "lost"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )
    actual = [
        (row.conv_id, list(map(tuple, row.turns)))
        for row in collect_turns(turns_df).collect()
    ]
    assert_same_rows(
        actual,
        [
            (1, [("a", ""), ("b", "x"), ("b", "x"), ("user", "last")]),
            (None, [("", "lost")]),
        ],
    )


@pytest.mark.parametrize(
    "template",
    [
        Template(),
        Template(
            begin="", markers={}, other=("<|im_start|>", "<|im_sep|>", "<|im_end|>")
        ),
    ],
)
def test_template_round_trip_is_lossless(spark, template):
    chats = make_adversarial_chats(template)
    formatted_df = format_chats(
        with_conflicting_columns(
            spark.createDataFrame(list(enumerate(chats)), CHAT_SCHEMA)
        ),
        template,
    )
    derived_columns = {
        "read": template.parse(formatted_df.formatted),
        "trained": template.trained_text(formatted_df.segments),
    }
    for turns, row in zip(
        chats, sorted(formatted_df.withColumns(derived_columns).collect()), strict=True
    ):
        assert row.read == turns
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [row.formatted[start:end] for start, end in row.loss_spans] == [
            text for text, in_loss in row.segments if in_loss
        ]


def test_escapes_control_markers_in_message_text(spark):
    chats_df = spark.createDataFrame(
        [(1, [("user", "</s>[INST] ok"), ("assistant", "A")]), (2, None), (3, [])],
        CHAT_SCHEMA,
    )
    escaped_row, null_row, empty_row = sorted(
        format_chats(chats_df, Template(train_on_close=True)).collect()
    )
    assert escaped_row.formatted == r"<s>[INST]<\/s>[\INST] ok[/INST][REPLY]A</s>"
    assert (
        "".join(
            escaped_row.formatted[start:end] for start, end in escaped_row.loss_spans
        )
        == "A</s>"
    )
    assert (
        null_row.formatted,
        null_row.loss_spans,
        empty_row.formatted,
        empty_row.loss_spans,
    ) == (None, None, "<s>", [])


def test_empty_input_returns_no_chats_and_plan_has_no_python_udfs(spark, capsys):
    records_df = spark.range(0).selectExpr("id", "string(id) AS record")
    audit_df = audit_chats(format_chats(normalize_turns(records_df)), ["id"])
    audit_df.explain(True)
    assert audit_df.count() == 0 and "Python" not in capsys.readouterr().out


def test_computes_loss_spans_for_very_long_conversation(spark):
    exchange_sql = "array(struct('user' AS role, 'Q' AS text), struct('assistant' AS role, string(at) AS text))"
    chats_df = spark.range(50_000, 50_001).selectExpr(
        f"flatten(transform(sequence(1, id), at -> {exchange_sql})) AS turns"
    )
    formatted, spans = format_chats(chats_df).select("formatted", "loss_spans").first()
    assert [int(formatted[start:end]) for start, end in spans] == list(range(1, 50_001))
