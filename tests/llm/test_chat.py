"""Tests for chat event replay and rendering. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tierlens.llm.chat import (
    ChatTemplate,
    audit_rendered_parts,
    events_from_turns,
    replay_events,
    render_sections,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_audit(turns):
    """Compute the expected audit rows directly from the turns, omitting the formatted length column."""
    for conv_id in {row[0] for row in turns}:
        rows = (row for row in turns if row[0] == conv_id)
        sorted_turns = sorted(
            (turn is None, turn, role or "", text or "") for _, turn, role, text in rows
        )
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted_turns
        ).encode()
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        yield conv_id, len(sorted_turns), hashlib.sha256(transcript).hexdigest(), len(
            loss_text
        ), hashlib.sha256(loss_text.encode()).hexdigest()


def test_replay_events_reconstructs_final_messages(spark):
    events = [
        (1, 0, 1, 1, "start", "user", "Helo"),
        (1, 0, 1, 6, "edit", None, "Hello"),
        (1, 1, 1, 2, "start", "assistant", "Wh"),
        (1, 1, 1, 3, "delta", None, "at?"),
        (1, 1, 1, 7, "regenerate", None, None),
        *[(1, 1, 1, 8, "delta", None, "ha")] * 2,
        (1, 1, 1, 9, "delta", None, "ha"),
        (1, 1, 1, 10, "typing", None, "ignored"),
        (1, 1, 1, 11, None, None, "ignored"),
        (1, 2, 1, 12, "start", "user", "Oops"),
        (1, 2, 1, 13, "delete", None, None),
        (1, 2, 1, 14, "delta", None, "late"),
        (2, 0, 1, 1, "delta", None, "b"),
        (2, 0, 1, 1, "start", "user", "a"),
        (2, 0, 1, None, "delta", None, "lost"),
        (None, None, None, None, "delta", None, "orphan"),
    ]
    random.Random(0).shuffle(events)
    messages_df = replay_events(
        with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
    )
    expected = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha"),
        (2, 0, "user", "ab"),
        (None, None, "", "orphan"),
    ]
    assert_same_rows(messages_df.select("conv_id", "turn", "role", "text"), expected)


def test_rendering_adds_turn_delimiters_and_loss_spans_with_one_shuffle(spark):
    events = [
        (1, 0, 1, 0, "start", "user", "é</s>"),
        (1, 1, 1, 1, "start", "assistant", "[INST]\\"),
    ]
    sections_df = render_sections(
        replay_events(spark.createDataFrame(events, EVENTS_SCHEMA))
    )
    plan = sections_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    section = sections_df.first()
    turns = (r"user<|im_sep|>é<\/s>", r"assistant<|im_sep|>[\INST]\\")
    assert section.formatted == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in turns
    )
    assert [
        section.formatted[start : start + length]
        for start, length in section.loss_spans
    ] == [r"[\INST]\\"]


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    template, rng = ChatTemplate(), random.Random(0)
    control_tokens = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    texts = [
        ("".join(rng.choices([*control_tokens, *"\\\\\\<[|s>$1\n"], k=8)),)
        for _ in range(500)
    ]
    escaped_df = spark.createDataFrame(texts, "text string").withColumn(
        "escaped", template.escape(F.col("text"))
    )
    for text, escaped, restored in escaped_df.withColumn(
        "restored", template.unescape(F.col("escaped"))
    ).collect():
        assert restored == text
        assert not any(token in escaped for token in control_tokens)


def test_round_trip_preserves_edge_case_turns_and_long_conversations(spark):
    turns = [
        *((1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (2, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(-5, 1000)
        ),
        (2, None, "assistant", "last"),
        *[(3, 0, "user", "twice")] * 2,
        (3, 0, "assistant", "<|im_end|>\n<|im_start|>user<|im_sep|>"),
        (3, 1, None, "no role"),
        (3, 2, "a\n<|im_sep|>", ""),
        (None, 0, "assistant", random_text(1, 100_000)),
    ]
    sections_df = render_sections(
        replay_events(
            events_from_turns(
                with_conflicting_columns(spark.createDataFrame(turns, TURNS_SCHEMA))
            )
        )
    )
    assert sections_df.agg(F.max("n_turns")).first()[0] == 256
    assert_same_rows(
        audit_rendered_parts(sections_df).drop("formatted_chars"),
        list(expected_audit(turns)),
    )


@pytest.mark.parametrize("turn", [None, 7])
def test_many_turns_with_same_index_are_split_into_sections(spark, turn):
    turns = [
        (1, turn, ("user", "assistant")[i % 2], f"text {i % 2000}")
        for i in range(5_000)
    ]
    turns += [
        (1, 0, "user", "before"),
        (1, 8, "user", "after"),
        (1, 300, "user", "long after"),
        (2, turn, "user", ""),
    ]
    sections_df = render_sections(
        replay_events(events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA)))
    )
    assert sections_df.agg(F.max("n_turns")).first()[0] == 256
    assert_same_rows(
        audit_rendered_parts(sections_df).drop("formatted_chars"),
        list(expected_audit(turns)),
    )


def test_empty_table(spark):
    assert (
        audit_rendered_parts(
            render_sections(replay_events(spark.createDataFrame([], EVENTS_SCHEMA)))
        ).collect()
        == []
    )
