"""All conversation turns in this module are synthetic test data."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, regexp_count

from hailyard.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from hailyard.llm.tables import read_corpus
from tests.llm.samples import PYTHON_PLAN_MARKERS, with_conflicting_columns
from tests.samples import make_dataframe
from tests.support import get_executed_plan, collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Two 🙂"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "One"),
        (1, 3, "user", "Bye"),
    ]
    row = format_conversations(make_dataframe(spark, TURNS_SCHEMA, rows)).first()
    assert (
        row.text
        == "### user:\nHi</turn>\n### assistant:\nOne\n<more/>\nTwo 🙂</turn>\n### user:\nBye</turn>\n"
    )
    assert row.n_blocks == 3
    assert [row.text[start:end] for start, end in row.loss_spans] == ["One", "Two 🙂"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|open|>", "<|says|>", "<|and|>", "<|shut|>")],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.after_role, template.joint, template.closing]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[2:] for marker in markers),
        *"\\01234#\né🙂 ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(8)
        ]
        for n in range(150)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    formatted = format_conversations(
        make_dataframe(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    text, spans = col("text"), col("loss_spans")
    parsed = formatted.select(
        "conv_id",
        parse_turns(text, template),
        extract_masked_text(text, spans, template),
    ).collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns, _ in parsed
    } == conversations
    for conv_id, _, loss_text in parsed:
        assert loss_text == "".join(
            content for role, content in conversations[conv_id] if role == "assistant"
        )


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, "assistant", None),
        (1, 2, None, "whose?"),
        (None, 0, "assistant", ""),
    ]
    turns = with_conflicting_columns(
        make_dataframe(spark, TURNS_SCHEMA, rows), "segment", "blocks", "loss_spans"
    )
    expected = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("", "whose?"),
        ("user", "last"),
    ]
    audit = [
        row[:5]
        for row in collect_sorted_tuples(
            audit_conversations(format_conversations(turns))
        )
    ]
    assert audit == [
        (1, *expected_digests(expected)),
        (None, *expected_digests([("assistant", "")])),
    ]
    assert audit_conversations(format_conversations(turns.limit(0))).collect() == []


def test_long_conversation_is_segmented_without_data_loss(spark):
    turns = [
        ("assistant" if n % 3 else "user", "x" * 500_000 if n == 7 else str(n))
        for n in range(2500)
    ]
    formatted = format_conversations(
        make_dataframe(
            spark, TURNS_SCHEMA, [(5, n, *turn) for n, turn in enumerate(turns)]
        )
    )
    assert collect_sorted_tuples(formatted.select("segment")) == [(0,), (1,), (2,)]
    assert audit_conversations(formatted).first()[1:5] == expected_digests(turns)


@pytest.mark.parametrize("turns_per_segment", [1, 4])
def test_text_and_loss_mask_are_independent_of_segment_boundaries(
    spark, turns_per_segment
):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "a:", None]
    texts = ["", "\n", "<more/>", "é🙂", None]
    rows = [
        (conv_id, n * 5000, rng.choice(roles), rng.choice(texts))
        for conv_id in (1, 2, None)
        for n in range(30)
    ]
    turns = make_dataframe(spark, TURNS_SCHEMA, rows)
    unsegmented = format_conversations(turns)
    segmented = format_conversations(turns, turns_per_segment=turns_per_segment)
    reassembled = dict.fromkeys((1, 2, None), "")
    for row in segmented.orderBy("segment").collect():
        reassembled[row.conv_id] += row.text
    assert collect_sorted_tuples(unsegmented.select("conv_id", "text")) == list(
        reassembled.items()
    )
    assert collect_sorted_tuples(
        audit_conversations(segmented)
    ) == collect_sorted_tuples(audit_conversations(unsegmented))


def test_segments_turns_with_tied_or_null_turn_numbers(spark):
    turns = make_dataframe(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "user", "again")] * 250 + [(1, None, "assistant", "and again")] * 250,
    )
    formatted = format_conversations(turns, turns_per_segment=100)
    turn_count = regexp_count("text", lit("again"))
    assert collect_sorted_tuples(formatted.select("segment", turn_count)) == [
        (segment, 100) for segment in range(5)
    ]
    audit = audit_conversations(formatted).first()
    assert audit[1:5] == expected_digests(
        [("user", "again")] * 250 + [("assistant", "and again")] * 250
    )
    assert audit.n_blocks == 2


@pytest.mark.parametrize(
    "markers",
    [{"closing": "\n"}, {"joint": "##"}, {"closing": "\\end"}, {"closing": "||"}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(**markers)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    formatted = format_conversations(read_corpus(spark, data_dir, "conversations"))
    assert get_executed_plan(formatted).count("Exchange hashpartitioning") == 1
    assert not any(
        node in get_executed_plan(audit_conversations(formatted))
        for node in PYTHON_PLAN_MARKERS
    )
