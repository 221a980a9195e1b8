"""All conversation turns in these tests are synthetic, except those from the sample dataset."""

import hashlib
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmart.llm.__main__ import main
from gridmart.llm.chat import (
    assemble_transcripts,
    audit_formatting,
    format_conversations,
    parse_turns,
    unescape,
)
from gridmart.llm.corpus import read
from gridmart.sources.tables import inline_table
from tests.comparison import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", ":", " ", "</turn>", "<", "/turn>", "\n", "é", "assistant"]
    ),
    max_size=6,
).map("".join)


def expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations, result = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    conversations.pop(None, None)
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_sha, loss_sha = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (full_text, loss_text)
        )
        result.append((conv_id, len(turns), full_sha, len(loss_text), loss_sha))
    return result


def test_applies_chat_template_and_loss_mask(spark):
    turns = inline_table(
        spark, [(1, 1, "assistant", "</turn>"), (1, 0, "user", "é?")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns).collect()
    assert row.text == "### user: é?</turn>\n### assistant: <\\/turn></turn>\n"
    assert row.loss_spans == [(36, 44)]
    assert audit_formatting(turns).first().formatted_chars == len(row.text)


@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_escaping_prevents_turn_injection(turns):
    rows = [
        dict(conv_id=1, part=0, first_row=index, opens=index == 0, role=role, text=text)
        for index, (role, text) in enumerate(turns)
    ]
    (formatted,) = assemble_transcripts(
        pa.RecordBatch.from_pylist(rows), "assistant"
    ).to_pylist()
    text = formatted["text"]
    assert parse_turns(text) == turns
    assert text.count("### ") == text.count("</turn>") == len(turns)
    loss_texts = [
        text.encode()[span["start"] : span["end"]].decode()
        for span in formatted["loss_spans"]
    ]
    assert list(map(unescape, loss_texts)) == [
        content for role, content in turns if role == "assistant"
    ]


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = read(spark, sample_dir, "conversations")
    assert_same_rows(
        audit_formatting(turns).drop("formatted_chars"),
        expected_audit(collect_rows(turns)),
    )


def test_splits_large_conversation_into_bounded_parts_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(300)
    ]
    rows += [(2, 0, "assistant", f"tie {index}") for index in range(50)] + [
        (3, 0, "user", "hi")
    ]
    turns = inline_table(spark, rows, TURNS_SCHEMA)
    parts = format_conversations(turns, turns_per_part=16)
    assert max(len(parse_turns(row.text)) for row in parts.collect()) == 16
    assert_same_rows(
        audit_formatting(turns, 16).drop("formatted_chars"), expected_audit(rows)
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(1, None, "user", "last"), (1, 1, None, "a"), (1, 0, "assistant", None)]
    rows += [(None, 0, "user", "")]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (2, -1, "assistant", "long ### " * 300_000)
    ]
    turns = inline_table(spark, rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("x"), "opens": F.lit("y")}
    )
    assert_same_rows(
        audit_formatting(turns).drop("formatted_chars"), expected_audit(rows)
    )
    assert audit_formatting(turns.limit(0)).collect() == []


def test_cli_writes_transcripts(spark, sample_dir, tmp_path):
    main(["chat_transcripts", "--data", sample_dir, "--output", str(tmp_path / "out")])
    output_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    turn_count = sum(len(parse_turns(row.text)) for row in output_rows)
    assert turn_count == read(spark, sample_dir, "conversations").count()
