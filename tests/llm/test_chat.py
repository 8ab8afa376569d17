"""Round-trip tests for chat formatting. All conversations here are synthetic."""

import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm.chat import CHAT_ML, INSTRUCT, Template, Turn, format_conversations
from hireledger.llm.chat.audit import audit_conversations
from hireledger.llm.chat.spans import render_with_spans
from hireledger.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, read_parquet_records
from tests.llm.brute_force import sha256
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

MARKUP = "</s> <s> [INST] [/INST] [TEXT] <|im_end|> <|im_sep|> /s> INST] < [ \\ 0 1 é".split()
TEXTS = st.lists(st.sampled_from([*MARKUP, " ", "\n"]), max_size=8).map("".join)
TURNS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=5
)


def messages(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df.repartition(3))


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns)
            ),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text),
            "rewrites_history": False,
        }


def locate_rendered_spans(render, turns):
    rendering = render_with_spans(render, turns)
    texts = [
        rendering.text[span.text_start : span.text_end] for span in rendering.turns
    ]
    assert (
        "".join(rendering.text[s.start : s.end] for s in rendering.turns)
        == rendering.text
    )
    return texts, rendering.rewrites_history


@pytest.mark.parametrize("template", [INSTRUCT, CHAT_ML])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TURNS)
def test_escaping_prevents_control_token_injection(template, turns):
    escaped = [Turn(*map(template.escape, turn)) for turn in turns]
    assert template.parse(template.render(escaped)) == turns
    assert locate_rendered_spans(template.render, escaped) == (
        [turn.text for turn in escaped],
        False,
    )


def test_template_preserves_plain_backslashes_and_rejects_ambiguous_control_tokens():
    assert INSTRUCT.escape(r"C:\new <b> [x] </s>") == r"C:\new <b> [x] <\/s>"
    with pytest.raises(ValueError):
        Template(INSTRUCT.render, ["<<SYS>>"])


def test_locates_spans_with_trimmed_numbered_and_repeated_text():
    def render(turns):
        return "".join(
            f"{n} {role}: {text.strip()}\n" for n, (role, text) in enumerate(turns)
        )

    turns = [Turn("user", " user "), Turn("assistant", ""), Turn("user", "2 user: \n")]
    assert locate_rendered_spans(render, turns) == (["user", "", "2 user:"], False)


def test_detects_rewrite_and_locates_spans_when_template_drops_earlier_reasoning():
    def render(turns):
        texts = [re.sub("<think>.*</think>", "", turn.text) for turn in turns[:-1]]
        return "".join(f"({text})" for text in [*texts, turns[-1].text])

    turns = [
        Turn("assistant", f"<think>hm</think>{answer}") for answer in ("yes", "no")
    ]
    assert locate_rendered_spans(render, turns) == (
        ["yes", "<think>hm</think>no"],
        True,
    )


def test_detects_rewrite_and_locates_spans_when_template_reorders_or_omits_turns():
    def render(turns):
        system = "".join(turn.text for turn in turns if turn.role == "system")
        return (
            "".join(f"({turn.text})" for turn in turns if turn.role == "user")
            + f"[{system}]"
        )

    turns = [
        Turn("system", "be brief"),
        Turn("user", "hi"),
        Turn("tool", "x"),
        Turn("user", "bye"),
    ]
    assert locate_rendered_spans(render, turns) == (["be brief", "hi", "", "bye"], True)


def test_sample_conversations_round_trip(spark, sample):
    rows = [
        tuple(row.values()) for row in read_parquet_records(sample, "conversations")
    ]
    result = audit_conversations(format_conversations(messages(spark, rows)))
    assert_same_rows(result.drop("formatted_chars"), compute_expected_digests(rows))


@pytest.mark.usefixtures("tiny_tasks", "nothing_is_small")
def test_handles_edge_case_rows_and_splits_oversized_conversation(spark):
    rows = [
        (None, n // 2, ("user", "assistant")[n % 2], f"line {n} </s>")
        for n in range(95)
    ]
    rows += [
        (1, None, None, None),
        (1, 0, "assistant", LONG_TEXT),
        (1, 0, "assistant", ""),
    ]
    rows += [(2, 5, "assistant", "again")] * 2 + [(2, -1, "narrator [TEXT] ", "😀\x00")]
    formatted = format_conversations(messages(spark, rows), max_turns=10)
    assert sorted(len(row.turns) for row in formatted.collect()) == [3, 3, 5, *[10] * 9]
    assert_same_rows(
        audit_conversations(formatted).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_max_bytes_splits_conversations_at_message_boundaries(spark):
    sizes = [400, 400, 400, 5000, 1, 1]
    rows = [(1, turn, "assistant", "x" * size) for turn, size in enumerate(sizes)]
    rows += [(2, 0, "user", "short"), (2, 1, "assistant", "enough")]
    formatted = format_conversations(
        messages(spark, rows), max_turns=100, max_bytes=1000
    )
    parts = formatted.orderBy("conv_id", "part").collect()
    assert [(len(row.turns), row.is_whole) for row in parts] == [
        (3, False),
        (1, False),
        (2, False),
        (2, True),
    ]
    assert_same_rows(
        audit_conversations(formatted).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_duplicate_messages_fill_parts_up_to_max_turns(spark):
    rows = [(1, 0, "assistant", "again")] * 95
    formatted = format_conversations(messages(spark, rows), max_turns=10)
    assert sorted(len(row.turns) for row in formatted.collect()) == [5, *[10] * 9]
    assert_same_rows(
        audit_conversations(formatted).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


@pytest.mark.parametrize(
    "limits", [{"max_turns": 3}, {"max_turns": 20, "max_bytes": 20}]
)
def test_concatenated_parts_match_full_rendering(spark, limits):
    turns = [Turn(("user", "assistant")[n % 2], f"line {n}") for n in range(10)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    formatted = format_conversations(messages(spark, rows), **limits)
    parts = [row.text for row in formatted.orderBy("part").collect()]
    full_text = INSTRUCT.render(turns)
    assert len(parts) > 1 and "".join(parts) == full_text
    expected = [
        row | {"formatted_chars": len(full_text)}
        for row in compute_expected_digests(rows)
    ]
    assert [
        row.asDict() for row in audit_conversations(formatted).collect()
    ] == expected


def test_detects_history_rewrite_across_parts(spark):
    def render(turns):
        drop_first = any(turn.text == "forget it" for turn in turns)
        return "".join(
            f"{n}({turn.text})" for n, turn in enumerate(turns) if n or not drop_first
        )

    turns = [
        *(Turn("assistant", f"line {n}") for n in range(12)),
        Turn("user", "forget it"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    formatted = format_conversations(
        messages(spark, rows), Template(render), max_turns=3
    )
    parts = formatted.orderBy("part").collect()
    assert "".join(row.text for row in parts) == render(turns)
    assert all(row.rewrites_history for row in parts)


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(format_conversations(messages(spark, []))).count() == 0
