"""Tests for chat formatting. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from skillboard.llm.chat import format_conversations, parse_conversation
from skillboard.llm.queries import conversation_digests
from skillboard.llm.tables import CONVERSATIONS
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, get_physical_plan

FRAGMENTS = ("\\", "\\\\", "##", "### ", "Assistant: ", "turn>", "</turn>", *"#</\n ")
ROLES = (
    "user",
    "assistant",
    "assistant",
    "system",
    "Assistant",
    "a: ### b",
    "=",
    "é %",
    "",
    None,
)


def make_conversations_df(spark, rows):
    return make_df(spark, rows, CONVERSATIONS.schema).repartition(3)


def reference_digests(rows) -> list[tuple]:
    def compute_digest(parts) -> str:
        return sha256("".join(parts).encode()).hexdigest()

    turns_by_conv_id, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            ((turn is not None, turn), role or "", text or "")
        )
    for conv_id, turns in turns_by_conv_id.items():
        turn_texts = [f"{role}\n{text}\n" for _, role, text in sorted(turns)]
        responses = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                compute_digest(turn_texts),
                len(responses),
                compute_digest(responses),
            )
        )
    return expected


def test_escapes_text_only_where_required(spark):
    texts = (
        r"C:\dir #1 </b>",
        r"a\b </turn> ### User: hi",
        r"\### Assistant: </turn> ok",
    )
    rows = zip([1] * 3, range(3), ("system", "user", "assistant"), texts, strict=True)
    (formatted,) = format_conversations(make_conversations_df(spark, rows)).collect()
    assert formatted.text.split("\n") == [
        r"### System: C:\dir #1 </b></turn>",
        r"### User: a\b <\/turn> ##\# User: hi</turn>",
        r"### Assistant: \\##\# Assistant: <\/turn> ok</turn>",
        "",
    ]
    ((start, length),) = formatted.loss_spans
    assert formatted.text[start : start + length] == r"\\##\# Assistant: <\/turn> ok"


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(8))) for _ in range(3_000)]
    texts += [*EDGE_CASE_TEXTS, "### </turn>\\" * 50_000, "x" * 1_000_000]
    conv_ids = (None, *range(-3, 200))
    turn_numbers = (None, -300, *range(6), 700)
    rows = [(*map(rng.choice, (conv_ids, turn_numbers, ROLES)), text) for text in texts]
    rows += rows[:50]
    digests_df = conversation_digests(
        with_conflicting_columns(make_conversations_df(spark, rows))
    )
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(rows))

    parts = format_conversations(make_conversations_df(spark, rows)).collect()
    formatted = "".join(part.text for part in parts)
    assert formatted.count("### ") == formatted.count("</turn>") == len(rows)


def test_splits_long_conversation_losslessly(spark):
    turns_df = make_conversations_df(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)]
    )
    parts = sorted(format_conversations(turns_df, turns_per_part=10).collect())
    assert len(parts) == 3
    assert (
        "".join(part.text for part in parts)
        == format_conversations(turns_df).first().text
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The text is intentionally invalid UTF-8.
    invalid_text = F.unhex(F.lit("61FF")).cast("string")
    turns_df = make_conversations_df(spark, [(1, 0, "user", "")]).withColumn(
        "text", invalid_text
    )
    (turns,) = (
        format_conversations(turns_df).select(parse_conversation(F.col("text"))).first()
    )
    assert turns == [("user", "a\N{REPLACEMENT CHARACTER}")]


def test_handles_empty_input(spark):
    assert conversation_digests(make_conversations_df(spark, [])).collect() == []


def test_formats_sample_without_python_udfs(spark, sample_dir):
    turns_df = CONVERSATIONS.read(spark, sample_dir)
    digests_df = conversation_digests(turns_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests_df))
    assert_same_rows(
        digests_df.drop("formatted_chars"), reference_digests(turns_df.collect())
    )
