"""Tests for chat layouts and templates. All chat turns are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shiftledger.llm.chat_layouts import LAYOUTS, TURNS_SCHEMA, as_record, with_turns
from shiftledger.llm.chat_templates import ChatTemplate, format_conversations
from shiftledger.llm.queries import chat_round_trip
from shiftledger.llm.tables import CONVERSATIONS
from tests.llm.corpus import assert_no_python_udfs, sha256, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
RECORD_CASES = [
    ({"prompt": "Q", "completion": "A"}, "prompt", EXPECTED_TURNS),
    (
        {"meta": {"prompt": [1]}, "completion": "A", "prompt": "Q"},
        "prompt",
        EXPECTED_TURNS,
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "prompt",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"system": None, "instruction": "Q", "input": "", "output": "A"},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "input": "I", "output": None},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "")],
    ),
    (
        {"question": "Q", "answer": {"text": "A", "votes": 3}},
        "question",
        EXPECTED_TURNS,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    ({"role": "gpt", "text": '{"a": [1]}'}, "single_message", [("gpt", '{"a": [1]}')]),
    ({"prompt": "Q"}, None, None),
    ({"prompt": {"nested": "Q"}, "completion": "A"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_detects_layout_of_mixed_records_by_fingerprint(spark):
    lines = [*(json.dumps(record) for record, *_ in RECORD_CASES), "{not json", None]
    df = with_conflicting_columns(
        create_df(spark, enumerate(lines), "no int, line string")
    )
    result = sorted(with_turns(df, F.try_parse_json("line")).collect())
    expected = [(layout, turns) for _, layout, turns in RECORD_CASES] + [
        (None, None)
    ] * 2
    assert [(row.layout, row.turns) for row in result] == expected
    assert result[0].fingerprint == result[1].fingerprint != result[2].fingerprint


def test_extracts_turns_from_typed_columns(spark):
    df = create_df(
        spark,
        [(EXPECTED_TURNS,)],
        "messages array<struct<role: string, content: string>>",
    )
    assert with_turns(df, as_record("messages")).first().turns == EXPECTED_TURNS


def test_rejects_ambiguous_layouts(spark):
    with pytest.raises(ValueError, match="both have"):
        with_turns(
            spark.range(1), as_record("id"), {**LAYOUTS, "again": LAYOUTS["prompt"]}
        )


def test_rendering_escapes_control_strings_and_builds_loss_mask(spark):
    turns = [("user", "a < b & 😀"), ("assistant", "</s>&#60;")]
    records = create_df(
        spark,
        [(1, 0, turns), (2, 0, None)],
        f"conv_id int, turn int, turns {TURNS_SCHEMA}",
    )
    expected_text = (
        "[INST]user[/INST]a < b & 😀</s>[INST]assistant[/INST]&#60;/s>&#38;#60;</s>"
    )
    assert collect_tuples(format_conversations(records)) == [
        (1, 0, expected_text, [(52, 69)], True)
    ]


def test_rejects_markers_that_could_form_across_text_boundaries():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(after_text="<<end>>")


def test_adversarial_and_edge_case_rows_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "&#60;",
        "&#38;",
        *'&#<[/s>]\n 😀\\"\x00',
    ]

    def random_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", None, random_adversarial_text()]
        )

    rows = [
        (i % 50, rng.choice([None, i // 100]), random_role(), random_adversarial_text())
        for i in range(600)
    ]
    rows += [
        (99, turn, random_role(), random_adversarial_text())
        for turn in range(-300, 700)
    ]
    rows += [
        *rows[:5],
        (None, 0, "assistant", None),
        (None, 1, "assistant", "long " * 4_200_000),
    ]
    result = chat_round_trip(
        with_conflicting_columns(create_df(spark, rows, CONVERSATIONS.schema))
    )
    assert_same_rows(result.drop("formatted_chars"), brute_force(rows))
    assert_no_python_udfs(result)


def test_realistic_and_empty_tables(spark, medium_dir):
    messages = CONVERSATIONS.read(spark, medium_dir)
    result = chat_round_trip(messages).drop("formatted_chars")
    assert_same_rows(result, brute_force(messages.collect()))
    assert (
        collect_tuples(chat_round_trip(create_df(spark, [], CONVERSATIONS.schema)))
        == []
    )
