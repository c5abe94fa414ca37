"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pyarrow as pa

from parcelscope.llm.chat_format import audit_chats, format_chats, parse_chat, unescape
from tests.llm.support import VERY_LONG_TEXT, with_conflicting_columns
from tests.support import group_by_key, collect_records, collect_sorted_rows

FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "é",
    "\U0001f600",
    "<|im_end|>\n",
    "<|im_start|>",
    "<|nl|>",
]


def make_conversations_df(spark, rows):
    schema = pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def assert_round_trip(rows, formatted):
    parts_by_conv = group_by_key(
        sorted(formatted, key=lambda part: part["part"]), lambda part: part["conv_id"]
    )
    rows_by_conv = group_by_key(rows, lambda row: row[0])
    assert parts_by_conv.keys() == rows_by_conv.keys()
    for conv_id, conv_rows in rows_by_conv.items():
        ordered = sorted(
            (t is None, t or 0, role or "", text or "")
            for _, t, role, text in conv_rows
        )
        expected_turns = [turn[2:] for turn in ordered]
        assert (
            parse_chat("".join(part["text"] for part in parts_by_conv[conv_id]))
            == expected_turns
        )
        loss_texts = [
            unescape(part["text"].encode()[span["start"] : span["stop"]].decode())
            for part in parts_by_conv[conv_id]
            for span in part["loss_spans"]
        ]
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_applies_chat_template_and_audits_output(spark):
    rows = [(7, 1, "assistant", "é <|im_end|>"), (7, 0, "user", "hi")]
    formatted_df = format_chats(make_conversations_df(spark, rows))
    text = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né <\\|im_end|><|im_end|>\n"
    assert collect_sorted_rows(formatted_df) == [
        (7, 0, text, [{"start": 52, "stop": 66}])
    ]
    turns_digest = hashlib.sha256(
        "user\nhi\nassistant\né <|im_end|>\n".encode()
    ).hexdigest()
    loss_digest = hashlib.sha256("é <|im_end|>".encode()).hexdigest()
    assert collect_sorted_rows(audit_chats(formatted_df)) == [
        (7, 2, turns_digest, 12, loss_digest, len(text))
    ]


def test_adversarial_and_edge_case_turns_round_trip_across_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(4)]),
            rng.choice(["user", "assistant", "assistant", None, make_fuzz_text()]),
            rng.choice([None, make_fuzz_text(), make_fuzz_text(), make_fuzz_text()]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:30], (99, 0, "assistant", VERY_LONG_TEXT)]
    assert_round_trip(
        rows, collect_records(format_chats(make_conversations_df(spark, rows)))
    )


def test_splits_long_conversation_into_size_limited_parts(spark, as_on_a_cluster):
    rows = [(1, turn // 50, "assistant", f"reply {turn // 25}") for turn in range(600)]
    df = make_conversations_df(spark, rows + [(2, 0, "user", "short")])
    split_df = format_chats(df, part_bytes=1_000)
    parts = collect_records(split_df)
    assert_round_trip(rows + [(2, 0, "user", "short")], parts)
    assert len(parts) > 20 and max(len(part["text"]) for part in parts) < 1_050
    assert collect_sorted_rows(audit_chats(split_df)) == collect_sorted_rows(
        audit_chats(format_chats(df))
    )


def test_handles_empty_input(spark):
    assert audit_chats(format_chats(make_conversations_df(spark, []))).count() == 0
