"""Tests for chat parsing and formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, table
from trendloom.llm.chat_layouts import Layout, Turn, with_canonical_turns, group_turns
from trendloom.llm.chat_template import Template, format_chats

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_records(spark, records):
    texts = (
        rec if rec is None or isinstance(rec, str) else json.dumps(rec)
        for rec in records
    )
    return table(spark, enumerate(texts), "conv_id long, record string")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_parse_to_same_canonical_turns(spark):
    records_by_layout = {
        "messages": messages(EXCHANGE),
        "message_parts": messages(
            [EXCHANGE[0], ("assistant", [{"text": "Hel"}, {"text": "lo"}])]
        ),
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "prompt": {"completion": "Hello", "prompt": "Hi", "system": None},
        "question": {
            "question": {"text": "Hi", "votes": 3},
            "answer": {"text": "Hello"},
        },
    }
    rows = collect_sorted_by_id(
        with_canonical_turns(make_records(spark, records_by_layout.values()))
    )
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in records_by_layout
    ]


def test_parses_record_with_very_long_text(spark):
    prompt = F.repeat(F.lit("a"), (F.col("id") + 21_000_000).cast("int")).alias(
        "prompt"
    )
    record = F.to_json(F.struct(prompt, F.lit("ok").alias("completion"))).alias(
        "record"
    )
    parsed_df = with_canonical_turns(spark.range(1).select(record))
    lengths = F.transform("turns", lambda turn: F.length(turn["text"]))
    assert parsed_df.select("layout", lengths).collect() == [
        ("prompt", [21_000_000, 2])
    ]


def test_schema_fingerprint_uses_only_known_paths(spark):
    layouts = [
        Layout("ticket", [Turn("user", ["ticket.title", "ticket.body"])], optional=())
    ]
    records = [
        {"ticket": {"title": "a", "body": '{"title": 1}'}},
        {"tags": [{"x": 1}], "ticket": {"body": None, "title": "b"}},
        {"ticket": {"title": "c"}, "body": "d"},
    ]
    first, second, third = collect_sorted_by_id(
        with_canonical_turns(make_records(spark, records), layouts)
    )
    assert (
        first.schema_fingerprint
        == second.schema_fingerprint
        != third.schema_fingerprint
    )
    assert (first.turns, second.turns) == (
        [("user", 'a\n\n{"title": 1}')],
        [("user", "b")],
    )
    assert (third.layout, third.turns) == (None, None)


def test_control_strings_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng, template = random.Random(0), Template()
    parts = [
        "<turn>",
        "<text>",
        "</turn>",
        "</tu",
        "rn>",
        "\\",
        "0",
        "1",
        "3",
        "\n",
        "😀",
        '"',
        " ",
    ]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randint(0, 8)))

    def random_chat(length):
        return [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(length)
        ]

    chats = [random_chat(length) for length in (*range(1, 40), 700)] + [
        [("assistant", "é " * 300_000)]
    ]
    formatted = F.col("formatted")
    parsed_df = format_chats(make_records(spark, map(messages, chats))).select(
        "conv_id",
        template.parse(formatted),
        template.masked_text(formatted, F.col("loss_spans")),
    )
    assert [row[1:] for row in collect_sorted_by_id(parsed_df)] == [
        (turns, "".join(text for role, text in turns if role == "assistant"))
        for turns in chats
    ]


def test_handles_edge_case_records(spark, capsys):
    records = [
        *[messages(EXCHANGE)] * 2,
        messages([(None, None)]),
        None,
        "",
        "{",
        "[1]",
        {"a": 1},
    ]
    records_df = corpora.with_conflicting_columns(make_records(spark, records))
    rows = collect_sorted_by_id(format_chats(records_df))
    assert [(row.formatted, row.loss_spans) for row in rows] == [
        *[("<turn>user<text>Hi</turn><turn>assistant<text>Hello</turn>", [(46, 51)])]
        * 2,
        ("<turn><text></turn>", []),
        *[(None, None)] * 5,
    ]
    corpora.assert_extra_columns_preserved(rows[0])
    empty_df = format_chats(
        spark.range(1).selectExpr("string(id) AS record").where("id > 0")
    )
    assert empty_df.collect() == []
    corpora.assert_no_python_or_shuffle(empty_df, capsys)


def test_group_turns_sorts_and_splits_into_parts(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, None, "user", "d"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
    ]
    turns_df = table(
        spark, rows + rows[:1], "conv_id long, turn long, role string, text string"
    )
    first = [("", ""), ("user", "b")]
    second = [("user", "c")] * 2
    last = [("user", "d")]
    parts = {row.part: row.turns for row in group_turns(turns_df, 2).collect()}
    assert parts == {0: first, 1: second, None: last}
    assert group_turns(turns_df, None).first().turns == first + second + last


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError):
        Template(start="<a><b>")
