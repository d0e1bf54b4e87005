"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

import pyarrow as pa
import pytest

from forgelake.llm import jobs
from forgelake.llm.chat_format import ChatTemplate, format_chats, digest_formatted_chats
from forgelake.llm.chat_layouts import collect_turns, parse_turns
from tests.llm.corpus import CONFLICTING_COLUMNS, sha256, stored, table
from tests.support import assert_rows, get_physical_plan, collect_rows

RECORD_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("record", pa.string()), ("turns", pa.string())]
)
TURN_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def round_trip(turns_df, turns_per_part):
    record_expr = "to_json(struct(CAST(turns AS array<struct<role string, content string>>) AS messages)) AS record"
    records_df = collect_turns(turns_df, turns_per_part).selectExpr(
        "conv_id", "part", record_expr
    )
    return digest_formatted_chats(format_chats(records_df, ["conv_id", "part"]))


def test_detects_layout_from_schema_fingerprint(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    cases = [
        ({"prompt": "Q", "completion": "A"}, "completion", EXCHANGE),
        (
            {
                "completion": "A",
                "meta": {"prompt": [1]},
                "messages[].role": 0,
                "prompt": "Q",
            },
            "completion",
            EXCHANGE,
        ),
        (
            {"system": "S", "prompt": "Q", "response": "A"},
            "response",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"system": None, "instruction": "Q", "input": "", "output": "A"},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "context",
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        (
            {"question": "Q", "answer": 42},
            "question",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {
                "prompt": "Q",
                "messages": [{"role": "gpt", "content": None}, {"content": "A"}],
            },
            "messages",
            [("gpt", ""), ("", "A")],
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": content_parts},
                    {"role": "tool", "content": "[1]"},
                ]
            },
            "messages",
            [("user", "Q?"), ("tool", "[1]")],
        ),
        *(
            (unknown, None, None)
            for unknown in ({"prompt": "Q"}, {"messages": []}, [1], None)
        ),
    ]
    texts = [*(json.dumps(record) for record, *_ in cases), '{"prompt": "cut of', None]
    parsed_df = parse_turns(table(spark, enumerate(texts), RECORD_SCHEMA))
    assert set(parsed_df.columns) == {
        "conv_id",
        "fingerprint",
        "layout",
        "turns",
        *CONFLICTING_COLUMNS,
    }
    actual = sorted(parsed_df.collect(), key=lambda row: row.conv_id)
    assert [(row.layout, row.turns) for row in actual] == [
        *(case[1:] for case in cases),
        *[(None, None)] * 2,
    ]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint


def test_escapes_turn_markers_and_limits_loss_spans_to_assistant_turns(spark):
    record = json.dumps(
        {"system": "😀 <b> \\", "prompt": "[/INST]<s>", "completion": "</s> <\\/s>"}
    )
    formatted_df = format_chats(
        table(spark, [(1, record), (1, record), (2, None)], RECORD_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(
        formatted_df
    ) and "Python" not in get_physical_plan(formatted_df)
    text = r"[SYS]😀 <b> \[/SYS][INST][\/INST]<\s>[/INST]<s><\/s> <\\/s></s>"
    expected = (1, text, [{"start": text.index("<s>") + 3, "end": len(text) - 4}])
    assert_rows(
        formatted_df.select("conv_id", "text", "loss_spans"),
        [expected, expected, (2, None, None)],
    )


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(10)
    fragments = [
        *'[<\\\n\0😀"',
        "/s>",
        "s>",
        "INST]",
        "[/INST]",
        "</s>",
        "[TEXT]",
        "[ROLE]",
        "[/ROLE]",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]", "", None]
    rows = [
        (
            rng.choice([0, None, i % 60]),
            rng.choice([None, -3, 5, i]),
            rng.choice(roles),
            text,
        )
        for i, text in enumerate(
            "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(900)
        )
    ]
    rows += [
        rows[0],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "long </s> " * 200_000),
    ]

    expected = []
    for key in {row[0] for row in rows}:
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == key
        )
        assistant_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        expected.append(
            (
                key,
                len(sorted_turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert_rows(
        round_trip(table(spark, rows, TURN_SCHEMA), 16).drop("formatted_chars"),
        expected,
    )
    assert (
        max(
            len(turns)
            for *_, turns in collect_rows(
                collect_turns(table(spark, rows, TURN_SCHEMA), 16)
            )
        )
        == 16
    )


def test_splits_only_long_conversations_and_preserves_digests(spark):
    turn_counts = {1: 4, 2: 5, None: 4}
    rows = [
        (conv_id, 100 * turn, "assistant", f"é {turn}")
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]
    turns_df = table(spark, rows, TURN_SCHEMA)
    assert {
        conv_id for conv_id, part, _ in collect_rows(collect_turns(turns_df, 4)) if part
    } == {2}
    assert_rows(round_trip(turns_df, 2), collect_rows(round_trip(turns_df, 5)))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(round_trip(table(spark, [], TURN_SCHEMA), 16)) == []


@pytest.mark.parametrize(
    "markers",
    [
        {"user": ("User:", "\n")},
        {"user": ("<s>", "</s>"), "assistant": ("<s>", "</s>")},
    ],
)
def test_rejects_non_reversible_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers)


def test_chat_records_job_formats_mixed_layout_files(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "a.jsonl").write_text('{"prompt": "p", "completion": "c"}\nbroken\n')
    (tmp_path / "more" / "b.jsonl").write_text(
        '{"conversations": [{"from": "human", "value": "h"}]}\n'
    )
    (tmp_path / "notes.txt").write_text("no record")
    assert_rows(
        jobs.chat_records(spark, str(tmp_path)).select("layout", "text"),
        [
            ("completion", "[INST]p[/INST]<s>c</s>"),
            (None, None),
            ("speakers", "[INST]h[/INST]"),
        ],
    )


def test_chat_turns_job_output_round_trips(spark, sample_dir):
    formatted_df = jobs.chat_turns(spark, sample_dir).orderBy("conv_id", "part")
    parsed = formatted_df.select(
        "conv_id", ChatTemplate().parse(formatted_df["text"])
    ).collect()
    input_rows = sorted(
        stored(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = [(conv_id, role, text or "") for conv_id, _, role, text in input_rows]
    assert [(conv_id, *turn) for conv_id, turns in parsed for turn in turns] == expected
